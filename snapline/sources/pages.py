"""API response pages: records, pagination signals and fetch assembly.

Landed pages are rows (dataset, run_id, page, body). A body is a bare JSON
array of records, or an object with the records under ``data`` (an array, or
a single value) and an optional ``pagination`` object; an object without
``data`` is itself the one record. Each body is parsed once into a VARIANT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapline.config import PAGE_SIZE
from snapline.session import keep_last_of_repeated_keys

PAGE_KEY = ("dataset", "run_id", "page")
FETCH_KEY = ("dataset", "run_id")


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Pages landed twice are identical rows; keep one per (dataset, run_id, page)."""
    return pages.dropDuplicates(list(PAGE_KEY))


def _texts(elements: Column) -> Column:
    return F.transform(elements, lambda x: F.to_json(x))


def _parsed(pages: DataFrame, keep) -> DataFrame:
    """Distinct pages with the body parsed once into VARIANT ``v`` (NULL when invalid).

    The parse sits inside a generator so later expressions reuse it instead of
    parsing the body again.
    """
    keep_last_of_repeated_keys(pages.sparkSession)
    row = F.struct(
        *[F.col(c) for c in keep],
        # Only text that is one value on its own is whole both inside an object and inside an array.
        F.when(
            F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1,
            F.try_variant_get(
                F.try_parse_json(F.concat(F.lit('{"r":'), F.col("body"), F.lit("}"))), "$.r", "variant"
            ),
        ).alias("v"),
        F.substring(F.ltrim("body"), 1, 1).alias("head"),
    )
    return distinct_pages(pages).select(F.inline(F.array(row)))


def payload_records(v: Column, head: Column) -> Column:
    """The records of a parsed response body as an array of JSON texts (empty if none).

    Array: its elements. Object whose ``data`` is an array: those elements.
    Object with any other non-null ``data``: that one value. Object with
    ``data`` absent or JSON null: the object itself. Scalars, JSON null and
    invalid text: no records. ``head`` is the body's first non-blank character.
    """
    data = F.try_variant_get(v, "$.data", "variant")
    data_array = F.try_variant_get(v, "$.data", "array<variant>")
    whole_array = F.try_variant_get(v, "$", "array<variant>")
    empty = F.array().cast("array<string>")
    return (
        F.when(v.isNull(), empty)
        .when(head == "[", _texts(whole_array))
        .when(head != "{", empty)
        .when(data_array.isNotNull(), _texts(data_array))
        .when(data.isNotNull() & ~F.is_variant_null(data), F.array(F.to_json(data)))
        .otherwise(F.array(F.to_json(v)))
    )


def has_next_page(v: Column, head: Column, n_records: Column, page_size: int = PAGE_SIZE) -> Column:
    """Whether the API signalled that another page follows this one.

    If the body's ``pagination`` object has the key ``next_page``: true exactly
    when it is not JSON null. Else, if it has non-null ``current_page`` and
    ``total_pages``: current < total. Else: the page is full (``page_size``
    records or more).
    """
    is_object = v.isNotNull() & (head == "{")
    next_page = F.try_variant_get(v, "$.pagination.next_page", "variant")
    current = F.try_variant_get(v, "$.pagination.current_page", "double")
    total = F.try_variant_get(v, "$.pagination.total_pages", "double")
    return (
        F.when(is_object & next_page.isNotNull(), ~F.is_variant_null(next_page))
        .when(is_object & current.isNotNull() & total.isNotNull(), current < total)
        .otherwise(n_records >= F.lit(page_size))
    )


def page_records(pages: DataFrame) -> DataFrame:
    """(dataset, run_id, page, pos, rec): one row per record of each distinct page."""
    return _parsed(pages, PAGE_KEY).select(
        *PAGE_KEY, F.posexplode(payload_records(F.col("v"), F.col("head"))).alias("pos", "rec")
    )


def page_flags(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """(dataset, run_id, page, n_records, has_next, valid) per distinct page."""
    parsed = _parsed(pages, PAGE_KEY)
    n_records = F.size(payload_records(F.col("v"), F.col("head"))).cast("int")
    counted = parsed.select(*PAGE_KEY, "v", "head", n_records.alias("n_records"))
    return counted.select(
        *PAGE_KEY,
        "n_records",
        has_next_page(F.col("v"), F.col("head"), F.col("n_records"), page_size).alias("has_next"),
        F.col("v").isNotNull().alias("valid"),
    )


def walked_pages(flags: DataFrame, paginated: Column | None = None) -> DataFrame:
    """Pages a fetch walks: from the first page up to and including the first
    page without a successor (all pages if every page has one). Where
    ``paginated`` (a column of ``flags``) is false, only page 1 is walked."""
    fetch = Window.partitionBy(*FETCH_KEY)
    last = F.min(F.when(~F.col("has_next"), F.col("page"))).over(fetch)
    marked = flags.withColumn("_last", last)
    keep = F.col("page") <= F.coalesce(F.col("_last"), F.col("page"))
    if paginated is not None:
        keep = keep & (paginated | (F.col("page") == 1))
    return marked.where(keep).drop("_last")


def assembled_records(pages: DataFrame, walked: DataFrame) -> DataFrame:
    """(dataset, run_id, seq, page, rec) for the walked pages, ``seq`` 0-based in
    (page, pos) order. Offsets come from per-page counts, so no window ever
    holds a whole fetch's records."""
    before = Window.partitionBy(*FETCH_KEY).orderBy("page").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = walked.select(
        *PAGE_KEY, F.coalesce(F.sum("n_records").over(before), F.lit(0)).alias("_offset")
    )
    return page_records(pages).join(offsets, list(PAGE_KEY)).select(
        "dataset", "run_id", (F.col("_offset") + F.col("pos")).cast("int").alias("seq"), "page", "rec"
    )


def envelopes_for(runs: DataFrame, records: DataFrame) -> DataFrame:
    """One envelope per planned fetch: its records in ``seq`` order (empty if none)."""
    packed = records.groupBy(*FETCH_KEY).agg(
        F.sort_array(F.collect_list(F.struct("seq", "rec"))).alias("_recs")
    )
    fetches = runs.dropDuplicates(list(FETCH_KEY))
    joined = fetches.join(packed, list(FETCH_KEY), "left")
    data = F.coalesce(F.col("_recs.rec"), F.array().cast("array<string>"))
    return joined.select(
        "dataset", "run_id", "fetched_at", "endpoint",
        F.size(data).cast("long").alias("row_count"), data.alias("data"),
    )


def utc_fetch_date(fetched_at: Column) -> Column:
    """UTC calendar date of an ISO fetch time as YYYY-MM-DD, whatever the session time zone."""
    seconds = F.unix_seconds(F.try_to_timestamp(fetched_at))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int")).cast("string")
