"""The dashboard: one date range and filter in, headlines, timelines, selectors and six tables out.

``dashboard`` returns the result tables as lazy DataFrames over one shared,
filtered and narrowed input. The batch jobs answer many saved dashboard
requests in one pass: views are summed up once per combination of filter values,
by blocks of days, and each request reads the few sums that make its range. No
request is answered with its own scan, and none touches single views.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.operators import breakdowns as B
from trafficlens.operators import calendar as C
from trafficlens.operators import visitors as V
from trafficlens.operators.filters import dimension_predicate, resolve_range
from trafficlens.operators.identity import visitors_seen, with_visitor
from trafficlens.functions.text import utc_date
from trafficlens.session import scratch_path
from trafficlens.sources import tables as T

# Query-string keys that name a date bound.
DATE_KEYS = ("from", "to")
# Tables of the dashboard: name, client type, dimension, breakdown kind and link prefix.
TABLES = (
    ("top_paths", "browser", "path", "views", ""),
    ("top_queries", "browser", "query", "views", None),
    ("top_referrers", "browser", "ref_domain", "views", "https://"),
    ("top_browsers", "browser", "agent", "visitors", None),
    ("top_feed_readers", "feed", "agent", "visitors", None),
    ("top_scrapers", "bot", "agent", "visitors", None),
)


def _form_decode(text: Column) -> Column:
    """Decode one form-urlencoded component: ``+`` is a space, percent escapes are UTF-8."""
    spaced = F.replace(text, F.lit("+"), F.lit(" "))
    return F.coalesce(F.try_url_decode(F.replace(spaced, F.lit(" "), F.lit("%20"))), spaced)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Resolve each raw dashboard query string into a date range and filter values.

    Pairs split on ``&``; key and value split at the first ``=``; the first
    value of a repeated key counts. Both dates are used only when both are
    valid ``yyyy-MM-dd`` dates; otherwise the range is the UTC year of the
    request. The parsing works on arrays inside each row, so it needs no
    shuffle.
    """
    pairs = F.transform(
        F.filter(F.split(F.coalesce(F.col("raw_query"), F.lit("")), "&"), lambda p: p != ""),
        lambda p: F.struct(
            _form_decode(F.regexp_extract(p, r"^([^=]*)", 1)).alias("k"),
            _form_decode(F.regexp_extract(p, r"(?s)^[^=]*=(.*)\z", 1)).alias("v"),
        ),
    )

    def first(key: str) -> Column:
        return F.get(F.filter(F.col("_pairs"), lambda x: x["k"] == key), 0)["v"]

    def valid_day(v: Column) -> Column:
        return F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(v, "yyyy-MM-dd"))

    year = F.year(utc_date(F.col("requested_at")))
    parsed = requests.withColumn("_pairs", pairs).select(
        "request_id",
        "requested_at",
        valid_day(first("from")).alias("_from"),
        valid_day(first("to")).alias("_to"),
        *[first(d).alias(d) for d in B.DIMENSIONS],
    )
    both = F.col("_from").isNotNull() & F.col("_to").isNotNull()
    return parsed.select(
        "request_id",
        F.when(both, F.col("_from")).otherwise(F.make_date(year, F.lit(1), F.lit(1))).alias("from_date"),
        F.when(both, F.col("_to")).otherwise(F.make_date(year, F.lit(12), F.lit(31))).alias("to_date"),
        *B.DIMENSIONS,
    )


def _bounds(views: DataFrame):
    row = views.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return row["lo"], row["hi"]


def _routed(views: DataFrame, parsed: DataFrame, dimensions: tuple[str, ...]) -> tuple[DataFrame, DataFrame, int]:
    """Views and requests by selection, that is by the filter values asked for, whatever the dates.

    Returns the requests as (request_id, selection, first, last), the views that
    a selection holds with ``selection`` and ``day``, and the number of days.
    Days count from the first one of ``views``, and requests are clipped to them.

    Selections are sorted by the set of dimensions they filter, of which there
    are at most 2 to the number of dimensions. For each set in use, a view's
    values of those dimensions are the join keys, so it meets one selection a set.
    """
    bounds = _bounds(views)
    lo, hi = (F.lit(day).cast("date") for day in bounds)
    bits = {d: 1 << i for i, d in enumerate(dimensions)}
    used = F.lit(0)
    for d, bit in bits.items():
        used = used + F.when(F.col(d).isNotNull(), bit).otherwise(0)
        parsed = parsed.where(F.col(d).isNull() | (F.col(d) != ""))
    asked = parsed.select(
        "request_id",
        F.datediff(F.greatest("from_date", lo), lo).alias("first"),
        F.datediff(F.least("to_date", hi), lo).alias("last"),
        used.alias("filters"),
        *dimensions,
    ).where("first <= last")
    # Written once: that fixes the numbers, and the join with the views knows the size.
    path = scratch_path(views.sparkSession, "selections")
    numbered = asked.select("filters", *[F.col(d).alias(f"_{d}") for d in dimensions]).distinct()
    numbered = numbered.withColumn("selection", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    selections = views.sparkSession.read.schema(numbered.schema).parquet(path)

    def joined(rows: DataFrame, keys: dict[str, Column]) -> DataFrame:
        same = rows["filters"] == selections["filters"]
        for d, key in keys.items():
            same = same & key.eqNullSafe(selections[f"_{d}"])
        return rows.join(selections, same).drop(selections["filters"], *[selections[f"_{d}"] for d in dimensions])

    sets = [row["filters"] for row in selections.select("filters").distinct().collect()]
    each = views.withColumns(
        {"day": F.datediff("date", lo), "filters": F.explode(F.array(*map(F.lit, sets)).cast("array<int>"))}
    )
    keys = {d: F.when(each["filters"].bitwiseAND(bit) != 0, each[d]) for d, bit in bits.items()}
    requests = joined(asked, {d: asked[d] for d in dimensions}).select("request_id", "selection", "first", "last")
    days = 0 if bounds[0] is None else (bounds[1] - bounds[0]).days + 1
    return requests, joined(each, keys), days


def _nearest(places: np.ndarray, mult: np.ndarray, passed: np.ufunc) -> np.ndarray:
    """For each view the nearest one, along ``places``, whose ``mult`` isn't ``passed`` by its own; -1 if none."""
    left = np.arange(len(mult))
    while len(left):
        left = left[places[left] >= 0]
        left = left[passed(mult[places[left]], mult[left])]
        places[left] = places[places[left]]
    return places


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(selection, type, first, last, mult, visitors) steps of the totals, from rows of one visitor's views each.

    In a range of days a visitor counts with the first of its largest views. A
    view is that one if the range begins after the nearest earlier view that is
    no smaller and ends before the nearest later one that is larger. This is a
    rectangle over (first day, last day), given by its corners: the total of a
    range is the sum of all steps at or before both of its days.
    """
    for batch in batches:
        views = batch.column("views")
        row = np.repeat(np.arange(len(views)), views.value_lengths().to_numpy())
        day, mult = (column.to_numpy().astype(np.int64) for column in views.flatten().flatten())
        order = np.lexsort((mult, day, row))
        row, day, mult, place = row[order], day[order], mult[order], np.arange(len(row))
        again = row[1:] == row[:-1]
        before = _nearest(np.where(np.r_[False, again], place - 1, -1), mult, np.less)
        after = _nearest(np.where(np.r_[again, False], place + 1, -1), mult, np.less_equal)
        begin, ended = np.where(before >= 0, day[before] + 1, 0), after >= 0
        at = np.concatenate([place, place, place[ended], place[ended]])
        first = np.concatenate([begin, day + 1, begin[ended], day[ended] + 1])
        last = np.concatenate([day, day, day[after[ended]], day[after[ended]]])
        sign = np.repeat([1, -1, -1, 1], [len(place), len(place), ended.sum(), ended.sum()])
        groups = batch.select(["selection", "type"]).take(pa.array(row[at]))
        steps = [pa.array(column) for column in (first, last, sign * mult[at], sign)]
        yield pa.RecordBatch.from_arrays([*groups.columns, *steps], ["selection", "type", "first", "last", "mult", "visitors"])


def _range_totals(held: DataFrame, days: int) -> DataFrame:
    """(selection, type, level, block, since, until, mult, visitors) sums of `_changes`.

    First days are summed by blocks of 1, 2, 4, ... days, since the days up to any
    one are a few whole blocks. A sum holds for last days from ``since`` until
    before ``until``. The rows grow with the days, not with the visitors.
    """
    seen = F.collect_set(F.struct("day", F.coalesce("mult", F.lit(0)).alias("mult")))
    visitors = held.groupBy("selection", "type", "visitor").agg(seen.alias("views")).drop("visitor")
    changes = visitors.mapInArrow(_changes, "selection bigint, type string, first bigint, last bigint, mult bigint, visitors bigint")
    sums = [F.sum(c).alias(c) for c in ("mult", "visitors")]
    changes = changes.groupBy("selection", "type", "first", "last").agg(*sums)
    levels = F.expr(f"filter(sequence(0, {days.bit_length()}), l -> shiftright(first, l) % 2 = 0)")
    keys = ["selection", "type", "level", "block"]
    blocks = changes.withColumn("level", F.explode(levels)).withColumn("block", F.expr("shiftright(first, level)"))
    order = Window.partitionBy(*keys).orderBy("last")
    return blocks.groupBy(*keys, "last").agg(*sums).select(
        *keys,
        F.col("last").alias("since"),
        F.coalesce(F.lead("last").over(order), F.lit(days)).alias("until"),
        *[F.sum(c).over(order).alias(c) for c in ("mult", "visitors")],
    )


def visitor_totals_batch(views: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, type, visitors) for many dashboard requests at once.

    Visitors are gathered once per selection, not per request. What they add to
    ranges of days is summed up beforehand, so a request reads a few sums,
    however many visitors it covers.
    """
    asked, held, days = _routed(views, parse_requests(requests), B.DIMENSIONS)
    levels = F.expr(f"filter(sequence(0, {days.bit_length()}), l -> shiftright(first + 1, l) % 2 = 1)")
    asked = asked.withColumn("level", F.explode(levels)).withColumn("block", F.expr("shiftright(first + 1L, level) - 1"))
    found = asked.join(_range_totals(held, days), ["selection", "level", "block"]).where("last >= since and last < until")
    totals = found.groupBy("request_id", "type").agg(F.sum("mult").alias("total"), F.sum("visitors").alias("seen"))
    return totals.where("seen > 0").select("request_id", "type", F.col("total").alias("visitors"))


def top_paths_batch(views: DataFrame, requests: DataFrame, n: int = 10) -> DataFrame:
    """(request_id, rank, value, count): each request's top browser paths with Others.

    Views are counted by blocks of 1, 2, 4, ... days, and a request adds up the
    few blocks that make its range.
    """
    parsed = parse_requests(requests)
    parsed = parsed.where(F.col("type").isNull() | (F.col("type") == "browser"))
    browser = views.where((F.col("type") == "browser") & F.col("path").isNotNull())
    asked, held, days = _routed(browser, parsed, tuple(d for d in B.DIMENSIONS if d != "type"))
    levels = f"sequence(0, {days.bit_length()})"
    daily = held.groupBy("selection", "path", "day").agg(F.count(F.lit(1)).alias("count"))
    blocks = daily.withColumn("level", F.explode(F.expr(levels))).withColumn("block", F.expr("shiftright(day, level)"))
    blocks = blocks.groupBy("selection", "level", "block", "path").agg(F.sum("count").alias("count"))
    # At each level, what is left of the range may begin or end with half of a larger block.
    low, high = "shiftright(first + shiftleft(1, l) - 1, l)", "shiftright(last + 1, l)"
    parts = (
        f"flatten(transform({levels}, l -> filter(array("
        f"if({low} < {high} and {low} % 2 = 1, struct(l as level, {low} as block), null), "
        f"if({low} < {high} and {high} % 2 = 1, struct(l as level, {high} - 1 as block), null)), p -> p is not null)))"
    )
    asked = asked.select("request_id", "selection", F.explode(F.expr(parts)).alias("part"))
    asked = asked.select("request_id", "selection", "part.level", "part.block")
    counts = asked.join(blocks, ["selection", "level", "block"]).groupBy("request_id", F.col("path").alias("value"))
    return B.top_with_others(counts.agg(F.sum("count").alias("count")), n, keys=("request_id",))


def _view_tables(selected: DataFrame) -> DataFrame:
    """(table, rank, value, count) of the three view-count tables, from one pass over browser views."""
    tables = [(name, column) for name, kind, column, measure, _ in TABLES if measure == "views"]
    pairs = F.array(*[F.struct(F.lit(name).alias("table"), F.col(column).alias("value")) for name, column in tables])
    browser = selected.where(F.col("type") == "browser").select(F.inline(pairs))
    counts = browser.where(F.col("value").isNotNull()).groupBy("table", "value").agg(F.count(F.lit(1)).alias("count"))
    return B.top_with_others(counts, keys=("table",))


def _visitor_tables(selected: DataFrame) -> DataFrame:
    """(table, rank, value, count) of the three agent tables, from one pass: one credit per type and visitor."""
    kinds = {kind: name for name, kind, _, measure, _ in TABLES if measure == "visitors"}
    table = F.lit(None).cast("string")
    for kind, name in kinds.items():
        table = F.when(F.col("type") == kind, F.lit(name)).otherwise(table)
    per_visitor = (
        selected.where(F.col("type").isin(*kinds))
        .groupBy(table.alias("table"), "visitor")
        .agg(F.min("agent").alias("value"), F.max("mult").alias("_mult"))
    )
    counts = (
        per_visitor.where(F.col("value").isNotNull())
        .groupBy("table", "value")
        .agg(F.sum("_mult").cast("bigint").alias("count"))
    )
    return B.top_with_others(counts, keys=("table",))


def dashboard(
    views: DataFrame,
    start: str | None,
    end: str | None,
    filters: dict | None,
    today: dt.date,
    stored: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Every result table of one dashboard page.

    ``views`` carries the resolved ``visitor``. The date bounds and site list
    come from the unfiltered table (``stored``, the fact table without visitor
    resolution, when given); everything else from the selection, which
    is persisted and returned under ``selection`` so the caller can
    ``unpersist`` it once the page is built. The six breakdown tables come from
    two passes: one counts browser views for paths, queries and referrers at
    once, the other credits each visitor once per type for the agent tables.
    """
    s, e = resolve_range(start, end, today)
    chosen = filters or {}
    # Every table reads this selection; it is computed once and kept (memory, then disk).
    selected = (
        views.where(F.col("date").between(F.lit(s), F.lit(e)) & dimension_predicate(chosen))
        .select("date", "type", "visitor", "mult", *[d for d in B.DIMENSIONS if d != "type"])
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    daily = V.daily_visitors(selected)
    timeline = C.dense_timeline(daily, s, e, today)
    stored = (views if stored is None else stored).select("date", "host")
    bounds = C.date_bounds(stored, today)
    out = {
        "selection": selected,
        "date_bounds": bounds,
        "hosts": C.distinct_hosts(stored),
        "headline": V.headline(V.total_visitors(selected), V.average_daily(daily)),
        "timeline": C.scale_timeline(timeline),
        "years": C.year_ranges(bounds, s, e),
        "drill": C.drill_ranges(timeline, s, e),
    }
    shared = B.with_shares(_view_tables(selected).unionByName(_visitor_tables(selected)), keys=("table",), drop_empty=True)
    for name, _, _, _, link in TABLES:
        table = shared.where(F.col("table") == name).drop("table")
        if link is not None:
            table = table.withColumn(
                "link", F.when(F.col("value").isNotNull(), F.concat(F.lit(link), F.col("value")))
            )
        out[name] = table
    return out


def _section(name: str, df: DataFrame, item=None, day=None, rank=None, count=None, label=None) -> DataFrame:
    """A table as rows of the long page; cells that aren't given are NULL."""
    cells = {"item": (item, "string"), "day": (day, "date"), "rank": (rank, "int"), "count": (count, "bigint"), "label": (label, "string")}
    columns = [(F.lit(None) if cell is None else cell).cast(kind).alias(column) for column, (cell, kind) in cells.items()]
    return df.select(F.lit(name).alias("section"), *columns)


# Titles of the breakdown tables as drawn on the page.
TITLES = {
    "top_paths": "Paths",
    "top_queries": "Queries",
    "top_referrers": "Referrers",
    "top_browsers": "Browsers",
    "top_feed_readers": "RSS Readers",
    "top_scrapers": "Scrapers",
}


def sections(report: dict[str, DataFrame]) -> DataFrame:
    """The page as it is drawn: titles, labels, and each range with its last day as label."""
    last_day = F.col("end_date").cast("string")
    item, day, rank, count, label = (F.col(c) for c in ("label", "start_date", "rank", "count", "label"))
    out = _section("headline", report["headline"], F.col("title"), None, F.col("position"), F.col("value"), label)
    parts = [
        _section("timeline", report["timeline"], F.col("type"), F.col("date"), None, F.col("visitors"), B.compact_count(F.col("visitors"))),
        _section("years", report["years"], item, day, None, F.col("selected").cast("int"), last_day),
        _section("months", report["drill"].where("kind = 'month'"), item, day, None, None, last_day),
        _section("hosts", report["hosts"], F.col("host"), None, rank),
        *[_section(title, report[name], F.col("value"), None, rank, count, label) for name, title in TITLES.items()],
    ]
    for part in parts:
        out = out.unionByName(part)
    return out


def flatten(report: dict[str, DataFrame]) -> DataFrame:
    """All dashboard tables as one long table (section, item, day, rank, count, label)."""
    bounds, years = report["date_bounds"], report["years"]
    value, rank, count, label, start = (F.col(c) for c in ("value", "rank", "count", "label", "start_date"))
    parts = [
        _section("headline", report["headline"], F.col("title"), None, F.col("position"), value, label),
        _section("timeline", report["timeline"], F.col("type"), F.col("date"), None, F.col("visitors"), F.col("scaled")),
        _section("date_bounds", bounds, F.lit("min"), F.col("min_date")),
        _section("date_bounds", bounds, F.lit("max"), F.col("max_date")),
        _section("hosts", report["hosts"], F.col("host"), None, rank),
        _section("years", years, label, start, label=F.when(F.col("selected"), F.lit("selected"))),
        _section("drill", report["drill"], label, start, label=F.col("kind")),
        *[_section(name, report[name], value, None, rank, count, label) for name, *_ in TABLES],
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Columns of the dashboard page written as one long table.
PAGE = "section string, item string, day date, rank int, count bigint, label string"

# Report window and filter of the saved example dashboard.
EXAMPLE_START = "2024-12-15"
EXAMPLE_END = "2025-03-31"
EXAMPLE_TODAY = dt.date(2025, 3, 15)


def dashboard_report(
    spark: SparkSession,
    folder: str,
    start: str | None = EXAMPLE_START,
    end: str | None = EXAMPLE_END,
    filters: dict | None = None,
    today: dt.date = EXAMPLE_TODAY,
) -> DataFrame:
    """The whole dashboard for one range and filter, as one long table of sections.

    The page (a few hundred rows) is computed once and written under the
    shared checkpoint folder, after which the persisted selection is released.
    """
    return _page(spark, folder, start, end, filters, today, flatten)


def dashboard_report_sections(
    spark: SparkSession,
    folder: str,
    start: str | None = "2024-01-01",
    end: str | None = "2024-12-31",
    filters: dict | None = None,
    today: dt.date = EXAMPLE_TODAY,
) -> DataFrame:
    """The dashboard of one site (or other filter) and range as one long table, ready to store or draw."""
    return _page(spark, folder, start, end, {"host": "harbor-notes.example"} if filters is None else filters, today, sections)


def _page(spark: SparkSession, folder: str, start, end, filters, today: dt.date, shape) -> DataFrame:
    """Compute a page once, write it, and release the selection that its tables share."""
    hits = T.page_hits(spark, folder)
    views = with_visitor(hits, T.confirmations(spark, folder))
    report = dashboard(views, start, end, filters, today, stored=hits)
    target = scratch_path(spark, "dashboard-page")
    try:
        shape(report).repartition(1).write.parquet(target)
    finally:
        report["selection"].unpersist()
    return spark.read.schema(PAGE).parquet(target)


def parse_dashboard_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved dashboard request resolved into its date range and filter values."""
    return parse_requests(T.dashboard_requests(spark, folder))


def dashboard_visitor_totals_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted visitors per type for every saved dashboard request, in one pass."""
    views = visitors_seen(T.page_hits(spark, folder), T.confirmations(spark, folder), ["date", *B.DIMENSIONS])
    return visitor_totals_batch(views, T.dashboard_requests(spark, folder))


def dashboard_top_paths_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Top browser paths with Others for every saved dashboard request, in one pass."""
    return top_paths_batch(T.page_hits(spark, folder), T.dashboard_requests(spark, folder)).select(
        "request_id", "rank", "value", "count"
    )
