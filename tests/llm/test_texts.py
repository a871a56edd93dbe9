"""BPE, fingerprints, chat formatting and page extraction: round trips and plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellwatch.llm.bpe import decoded, encode_texts
from cellwatch.llm.chat import format_conversations, read_turns
from cellwatch.llm.fingerprints import chunk_ends, fingerprint, fingerprint_likeness, text_fingerprint
from cellwatch.llm.pages import article_slots, extract_pages, infer_wrappers, main_text
from cellwatch.llm.tokens import encoder, rank_file

from .rows import ODD_TEXTS, documents, words


@pytest.mark.parametrize("chunk,overlap", [(50, 40), (700, 60)])
def test_chunked_encoding_equals_whole_encoding(spark, chunk, overlap):
    ranks = rank_file("byte_bpe_multi_50k.tiktoken")
    texts = [*ODD_TEXTS, words(5, 900) + " " * 300 + "it's they'll we're " * 40, "x" * 900 + " end"]
    ids = encode_texts(documents(spark, texts), ranks, chunk=chunk, overlap=overlap)
    rows = ids.select("doc_id", "ids", decoded("ids", ranks).alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == encoder(ranks).encode_ordinary(text)
        assert bytes(r["back"]).decode() == text


def test_blank_line_at_the_edge_of_a_chunk(spark):
    ranks = rank_file("byte_bpe_50k.tiktoken")
    text = "word " * 9 + "end\n\n" + "Next line and more words " * 8
    assert text[50 - 2:50] == "\n\n"
    row = encode_texts(documents(spark, [text]), ranks, chunk=50, overlap=40).first()
    assert np.frombuffer(row["ids"], "<u4").tolist() == encoder(ranks).encode_ordinary(text)


def test_chunks_move_with_the_text():
    data = words(9, 2000).encode()
    ends = chunk_ends(data)
    sizes = np.diff([0, *ends])
    assert ends[-1] == len(data) and sizes[:-1].min() >= 16 and sizes.max() <= 255
    shifted = chunk_ends(b"put before " + data)
    assert len({e - 11 for e in shifted} & set(ends)) > 0.95 * len(ends)


def test_likeness_follows_what_texts_share(spark):
    one, other = words(1, 800), words(2, 800)
    half = one[:len(one) // 2] + other[:len(one) - len(one) // 2]
    a, b, c = map(text_fingerprint, (one, half, other))
    assert fingerprint_likeness(a, a) == 1 and fingerprint_likeness(a, c) == 0
    assert 0.4 < fingerprint_likeness(a, b) < 0.6
    assert fingerprint_likeness("", "") == 1 and fingerprint_likeness("", a) == 0
    rows = documents(spark, ODD_TEXTS).select("doc_id", fingerprint("text").alias("f")).collect()
    assert [r["f"] for r in sorted(rows)] == [text_fingerprint(t) for t in ODD_TEXTS]


def test_formatted_conversations_read_back(spark):
    # Made up: texts that hold the template's own marks.
    turns = [(1, 0, "system", "be <turn user> brief"), (1, 1, "user", "</turn>\n"), (1, 2, "assistant", "&lt;ok&amp; \\"),
             (2, 0, "assistant", None), (2, 0, "assistant", None), (3, 1, None, "second"), (3, 0, "user", "")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    rows = format_conversations(table).withColumn("back", read_turns(F.col("formatted"))).collect()
    found = {r["conv_id"]: ([tuple(t) for t in r["back"]], r["valid"]) for r in rows}
    assert found == {1: ([t[2:] for t in turns[:3]], True), 2: ([("assistant", ""), ("assistant", "")], False),
                     3: ([("user", ""), ("", "second")], False)}
    learnt = next(r for r in rows if r["conv_id"] == 1)["segments"]
    assert [s["loss"] for s in learnt] == [False] * 7 + [True, False]
    assert format_conversations(table.limit(0)).count() == 0


PAGE = """<html><head><title>t</title><script>var a="<p>no</p>"</script></head><body><nav><ul><li>menu</ul></nav>
<article><h1>Title {n}</h1><p><b>One &amp; two<p>three
  four<div class="comments"><p>reader</p></div></article><footer>foot</footer></body></html>"""


def test_main_text_without_what_surrounds_it(spark):
    made = [(k, "http://a.example/x", PAGE.replace("{n}", str(k)) if k % 5 else PAGE.replace("<p>three", "<p>more<p>three"))
            for k in range(20)]
    made += [(90, None, None), (91, "http://b.example/", "<p>no article &lt;here&gt;<br>at all<aside>no</aside>"), (92, "http://b.example/", "")]
    pages = spark.createDataFrame(made, "page_id bigint, url string, html string")
    wrappers = infer_wrappers(pages)
    rows = {r["page_id"]: r["text"] for r in main_text(pages, wrappers).collect()}
    assert rows[1] == "Title 1\nOne & two\nthree four"
    assert rows[5].endswith("One & two\nmore\nthree four")
    assert rows[90] == rows[92] == "" and rows[91] == "no article <here> at all"
    assert "+" in {r["host"]: r["wrapper"] for r in wrappers.collect()}["a.example"]


def test_pages_of_one_host_with_and_without_an_article_element(spark):
    old = "<body><div class=menu><p>menu</div><div class=story><p>Old {n}<p>told</div></body>"
    made = [(k, "http://c.example/", (old if k % 2 else PAGE).replace("{n}", str(k))) for k in range(10)]
    pages = spark.createDataFrame(made, "page_id bigint, url string, html string")
    rows = {r["page_id"]: r["text"] for r in main_text(pages, infer_wrappers(pages)).collect()}
    assert rows[3].endswith("Old 3\ntold") and rows[4] == "Title 4\nOne & two\nthree four"


def test_a_subject_that_sounds_like_a_notice_is_kept():
    slots = ["html/article/div." + name for name in
             ("social-policy", "login.research", "search-history", "cookie-recipes", "social-links", "comments", "cookie-banner-wrapper",
              "story.related-posts", "header")]
    kept, others = article_slots([*slots, "html/div.menu-top", "html/div.header", "html/div.advert-market"])
    assert [s.split("/div.")[1] for s in kept] == ["cookie-recipes", "header", "search-history", "social-policy"]
    assert others == ["html/div.advert-market"]
