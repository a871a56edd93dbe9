"""Dimension feeds and ground-truth incidents: keyed upserts and merges.

Sites and cells arrive as seed feeds where a key can be re-seeded and a row
can be delivered twice.  The current dimension keeps, per key, the row with
the newest ``seeded_ts``.  Incidents arrive as start and end notices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.strategy import checked_broadcast
from ..duckdb_sql import with_ctes

SITE_COLUMNS = ("site_id", "region", "latitude", "longitude", "site_type", "seeded_ts")
CELL_COLUMNS = ("cell_id", "site_id", "technology", "band", "max_capacity_users",
                "is_repeat_offender", "seeded_ts")
INCIDENT_COLUMNS = ("incident_id", "cell_id", "incident_type", "start_ts", "end_ts",
                    "severity", "created_ts")


def latest_per_key(df: DataFrame, key: str, order: str, columns) -> DataFrame:
    """One row per ``key``: the values of its row with the greatest ``order``.

    Ties are broken by the remaining values so the result never depends on
    arrival order.  ``max_by`` combines partially before the shuffle.
    """
    rest = [c for c in columns if c != key]
    pick = F.max_by(F.struct(*rest), F.struct(order, *[c for c in rest if c != order]))
    return df.groupBy(key).agg(pick.alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in rest])


def upsert(current: DataFrame | None, feed: DataFrame, key: str, order: str, columns) -> DataFrame:
    """Keyed upsert: the newer row replaces the stored one; replaying a feed changes nothing."""
    rows = feed.select(*columns)
    if current is not None:
        rows = current.select(*columns).unionByName(rows)
    return latest_per_key(rows, key, order, columns)


def upsert_sites(sites_feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current site dimension: one row per site, newest seed wins."""
    return upsert(current, sites_feed, "site_id", "seeded_ts", SITE_COLUMNS)


def upsert_cells(cells_feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current cell dimension: one row per cell, newest seed wins; dirty values kept."""
    return upsert(current, cells_feed, "cell_id", "seeded_ts", CELL_COLUMNS)


def merge_incident_labels(notices: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Ground-truth incidents from start and end notices, in any arrival order.

    A started notice with the smallest ``logged_ts`` fixes cell, type,
    severity, start and creation time; later started notices change nothing.
    ``end_ts`` comes from the ended notice with the greatest ``logged_ts``.
    End notices of incidents never started are ignored.  ``current`` is a
    previously merged table carrying ``end_logged_ts``; merging is
    associative, so batches may arrive in any order.
    """
    started = notices.filter(F.col("phase") == "started").select(
        "incident_id", "cell_id", "incident_type", "severity",
        F.col("phase_ts").alias("start_ts"), F.col("logged_ts").alias("created_ts"))
    ended = notices.filter(F.col("phase") == "ended").select(
        "incident_id", F.col("phase_ts").alias("end_ts"), F.col("logged_ts").alias("end_logged_ts"))
    if current is not None:
        started = started.unionByName(current.select(
            "incident_id", "cell_id", "incident_type", "severity", "start_ts", "created_ts"))
        ended = ended.unionByName(current.filter(F.col("end_ts").isNotNull())
                                  .select("incident_id", "end_ts", "end_logged_ts"))
    first_start = started.groupBy("incident_id").agg(
        F.min_by(F.struct("cell_id", "incident_type", "severity", "start_ts", "created_ts"),
                 F.struct("created_ts", "start_ts", "severity")).alias("_s"))
    last_end = ended.groupBy("incident_id").agg(
        F.max_by(F.struct("end_ts", "end_logged_ts"), F.struct("end_logged_ts", "end_ts")).alias("_e"))
    merged = first_start.join(last_end, "incident_id", "left")
    return merged.select(
        "incident_id", "_s.cell_id", "_s.incident_type", "_s.start_ts",
        F.col("_e.end_ts").alias("end_ts"), "_s.severity", "_s.created_ts",
        F.col("_e.end_logged_ts").alias("end_logged_ts"))


def incidents_table(notices: DataFrame) -> DataFrame:
    """The incident table with its public columns."""
    return merge_incident_labels(notices).select(*INCIDENT_COLUMNS)


def list_sites(sites: DataFrame) -> DataFrame:
    """Current sites ordered by id."""
    return sites.select("site_id", "region", "latitude", "longitude", "site_type").orderBy("site_id")


def list_cells(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Current cells with their site's region and type, ordered by id."""
    s = checked_broadcast(sites.select("site_id", "region", "site_type"))
    return (cells.join(s, "site_id", "left")
                 .select("cell_id", "site_id", "region", "site_type", "technology", "band",
                         "max_capacity_users", "is_repeat_offender")
                 .orderBy("cell_id"))


def filter_options(cells: DataFrame, sites: DataFrame, regions=None, site_ids=None) -> DataFrame:
    """Values for the dashboard filters: regions, technologies, sites of chosen regions,
    cells of chosen sites (``None`` means all)."""
    chosen_sites = sites if regions is None else sites.filter(F.col("region").isin(list(regions)))
    chosen_cells = cells if site_ids is None else cells.filter(F.col("site_id").isin(list(site_ids)))
    parts = [
        sites.select(F.lit("region").alias("option"), F.col("region").alias("value")),
        cells.select(F.lit("technology").alias("option"), F.col("technology").alias("value")),
        chosen_sites.select(F.lit("site").alias("option"), F.col("site_id").alias("value")),
        chosen_cells.select(F.lit("cell").alias("option"), F.col("cell_id").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().orderBy("option", "value")


def check_constraints(sites: DataFrame, cells: DataFrame, incidents: DataFrame,
                      clean: DataFrame) -> DataFrame:
    """Violations per (table, rule), zero counts included.

    Parquet enforces no keys, references or allowed values, so these audits
    replace the database's constraints.  Every rule is one aggregate over
    its table; reference checks are anti joins against the dimension keys.
    """
    site_ids = checked_broadcast(sites.select("site_id").distinct())
    cell_ids = checked_broadcast(cells.select("cell_id").distinct())

    def counts(table: str, df: DataFrame, rules: dict) -> DataFrame:
        agg = df.agg(*[F.count_if(cond).alias(r) for r, cond in rules.items()])
        stack = ", ".join(f"'{r}', `{r}`" for r in rules)
        return agg.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)") \
                  .select(F.lit(table).alias("table_name"), "rule",
                          F.col("violations").cast("bigint").alias("violations"))

    sites_r = counts("sites", sites, {
        "bad_site_type": ~F.coalesce(F.col("site_type").isin("urban", "suburban", "highway"), F.lit(False))})
    cells_flag = cells.join(site_ids.withColumn("_site_ok", F.lit(True)), "site_id", "left")
    cells_r = counts("cells", cells_flag, {
        "unknown_site": F.col("_site_ok").isNull(),
        "bad_capacity": F.coalesce(F.col("max_capacity_users") <= 0, F.lit(True)),
        "bad_technology": ~F.coalesce(F.col("technology").isin("4G", "5G"), F.lit(False)),
    })
    inc_flag = incidents.join(cell_ids.withColumn("_cell_ok", F.lit(True)), "cell_id", "left")
    inc_r = counts("incidents", inc_flag, {
        "unknown_cell": F.col("_cell_ok").isNull(),
        "bad_type": ~F.coalesce(F.col("incident_type").isin(
            "CONGESTION", "HARDWARE", "OUTAGE", "INTERFERENCE"), F.lit(False)),
        "bad_severity": ~F.coalesce(F.col("severity").isin("LOW", "MEDIUM", "HIGH", "CRITICAL"), F.lit(False)),
        "end_before_start": F.coalesce(F.col("end_ts") < F.col("start_ts"), F.lit(False)),
    })
    clean_flag = clean.join(cell_ids.withColumn("_cell_ok", F.lit(True)), "cell_id", "left")
    clean_r = counts("clean", clean_flag, {
        "unknown_cell": F.col("_cell_ok").isNull(),
        "bad_status": ~F.coalesce(F.col("network_status").isin("UP", "DOWN"), F.lit(False)),
    })
    dup = (clean.groupBy("cell_id", "event_ts").count()
                .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("violations"))
                .select(F.lit("clean").alias("table_name"), F.lit("duplicate_key").alias("rule"), "violations"))
    return sites_r.unionByName(cells_r).unionByName(inc_r).unionByName(clean_r).unionByName(dup)


# ---- SQL restatements (DuckDB), used by the tests ----------------------
UPSERT_SITES_SQL = with_ctes("SELECT * FROM cur_sites", "cur_sites")
UPSERT_CELLS_SQL = with_ctes("SELECT * FROM cur_cells", "cur_cells")
MERGE_INCIDENT_LABELS_SQL = with_ctes("SELECT * FROM incidents", "incidents")
LIST_SITES_SQL = with_ctes("""
SELECT site_id, region, latitude, longitude, site_type FROM cur_sites ORDER BY site_id""", "cur_sites")
LIST_CELLS_SQL = with_ctes("""
SELECT c.cell_id, c.site_id, s.region, s.site_type, c.technology, c.band, c.max_capacity_users,
       c.is_repeat_offender
FROM cur_cells c LEFT JOIN cur_sites s USING (site_id) ORDER BY c.cell_id""", "cur_cells", "cur_sites")
FILTER_OPTIONS_SQL = with_ctes("""
SELECT DISTINCT * FROM (
    SELECT 'region' AS option, region AS value FROM cur_sites
    UNION ALL SELECT 'technology', technology FROM cur_cells
    UNION ALL SELECT 'site', site_id FROM cur_sites
    UNION ALL SELECT 'cell', cell_id FROM cur_cells)
ORDER BY option, value""", "cur_cells", "cur_sites")
