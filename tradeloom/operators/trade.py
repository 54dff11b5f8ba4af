"""Trade records: payload flattening, extract union, selection and slice coverage."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions import quoted, read_whole_int
from tradeloom.functions.text import in_list
from tradeloom.operators.joins import bounded_broadcast, counted_broadcast

# Landed trade record columns, in file order, with their types.
TRADE_FIELDS = (
    ("period", "string"),
    ("typeCode", "string"),
    ("freqCode", "string"),
    ("reporterCode", "string"),
    ("reporterISO", "string"),
    ("reporterDesc", "string"),
    ("flowCode", "string"),
    ("partnerCode", "string"),
    ("partnerISO", "string"),
    ("partnerDesc", "string"),
    ("partner2Code", "string"),
    ("clCode", "string"),
    ("cmdCode", "string"),
    ("cmdDesc", "string"),
    ("customsCode", "string"),
    ("motCode", "string"),
    ("qtyUnitCode", "string"),
    ("quantity", "double"),
    ("netWgt", "double"),
    ("trade_value", "double"),
    ("isReported", "boolean"),
    ("fetched_at", "timestamp_ntz"),
)

# Fields of one record inside a provider response: (output column, JSON path,
# type). Nested objects become flat columns named after their path.
RECORD_FIELDS = (
    ("typeCode", "$.typeCode", "string"),
    ("freqCode", "$.freqCode", "string"),
    ("period", "$.period", "string"),
    ("reporterCode", "$.reporterCode", "string"),
    ("reporterISO", "$.reporterISO", "string"),
    ("flowCode", "$.flowCode", "string"),
    ("partnerCode", "$.partnerCode", "string"),
    ("partnerISO", "$.partnerISO", "string"),
    ("partner2Code", "$.partner2Code", "string"),
    ("clCode", "$.clCode", "string"),
    ("cmdCode", "$.cmdCode", "string"),
    ("customsCode", "$.customsCode", "string"),
    ("motCode", "$.motCode", "string"),
    ("trade_value", "$.trade_value", "double"),
    ("quantity", "$.quantity", "double"),
    ("isReported", "$.isReported", "boolean"),
    ("qtyUnit_code", "$.qtyUnit.code", "string"),
    ("qtyUnit_abbr", "$.qtyUnit.abbr", "string"),
)

# Columns of a consolidated extract: landed columns, then the nested unit
# fields that only responses carry.
EXTRACT_FIELDS = TRADE_FIELDS + (("qtyUnit_code", "string"), ("qtyUnit_abbr", "string"))

# The request filters a run applies, with their usual values.
DEFAULT_TRADE_FILTERS = {
    "typeCode": "C",
    "freqCode": "A",
    "clCode": "HS",
    "flowCode": "M",
    "partner2Code": "0",
    "customsCode": "C00",
    "motCode": "0",
}
DEFAULT_PRODUCT_LEVEL = "AG2"

NULL_PAYLOAD, NOT_JSON, NO_DATASET, EMPTY = "null_payload", "not_json", "no_dataset", "empty"


def _record_struct(fields: Sequence[tuple[str, str, str]]) -> str:
    """A struct type string that reads a record's fields as text in one cast."""
    top: dict[str, object] = {}
    for _, path, _ in fields:
        parts = path[2:].split(".")
        node = top
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        node[parts[-1]] = "string"

    def render(node) -> str:
        inner = ", ".join(f"`{k}`: {render(v) if isinstance(v, dict) else v}" for k, v in node.items())
        return f"struct<{inner}>"

    return render(top)


def payload_parts(payload: Column, fields: Sequence[tuple[str, str, str]] = RECORD_FIELDS) -> tuple[Column, Column]:
    """Classify a raw response body and pull out its typed records.

    Returns ``(records, reason)``: ``records`` is an array of record structs
    (NULL when the response gives no rows) and ``reason`` is NULL for a usable
    response, else ``null_payload``, ``not_json``, ``no_dataset`` or ``empty``.

    The body must be exactly one JSON value, with double quotes: it has to parse
    both as the only element of a list and as a member of an object, so truncated
    text, markup and anything after the value are rejected. The value is then
    either a list of records or an object whose ``dataset`` member is a list;
    anything else (an error object, a scalar) has no dataset. A list that holds
    plain values among its records is read element by element, and such an element
    is a record without fields. A field that is missing or JSON null is NULL.
    """
    rec = _record_struct(fields)
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_bad"}
    member = F.from_json(F.concat(F.lit('{"v":'), payload, F.lit("}")), "v string, _bad string", strict)
    only_element = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    one_value = F.coalesce(only_element & member["_bad"].isNull(), F.lit(False))
    lead = F.substring(F.regexp_replace(payload, r"^[ \t\r\n]+", ""), 1, 1)

    def one_by_one(elements: Column) -> Column:
        return F.transform(elements, lambda x: F.from_json(x, rec))

    as_list = F.coalesce(F.from_json(payload, f"array<{rec}>"), one_by_one(F.from_json(payload, "array<string>")))
    dataset = F.from_json(payload, f"struct<dataset: array<{rec}>>")["dataset"]
    as_object = F.coalesce(dataset, one_by_one(F.from_json(payload, "struct<dataset: array<string>>")["dataset"]))
    records = F.when(one_value & (lead == "["), as_list).when(one_value & (lead == "{"), as_object)
    reason = (
        F.when(payload.isNull(), F.lit(NULL_PAYLOAD))
        .when(~one_value, F.lit(NOT_JSON))
        .when(records.isNull(), F.lit(NO_DATASET))
        .when(F.array_size(records) == 0, F.lit(EMPTY))
    )
    return records, reason


def parse_payloads(
    responses: DataFrame,
    keep: Sequence[str] = ("response_id", "period", "reporterCode"),
    fields: Sequence[tuple[str, str, str]] = RECORD_FIELDS,
) -> DataFrame:
    """Each response's typed ``records`` and ``reason`` (NULL when usable)."""
    kept = [c for c in keep if c in responses.columns]
    records, reason = payload_parts(F.col("payload"), fields)
    return responses.select(*kept, records.alias("records"), reason.alias("reason"))


def records_of(
    parsed: DataFrame,
    fields: Sequence[tuple[str, str, str]] = RECORD_FIELDS,
    keep: Sequence[str] = ("response_id",),
) -> DataFrame:
    """One row per parsed record, nested fields as flat columns, after the response's ``keep`` columns."""
    exploded = parsed.select(*keep, F.posexplode("records").alias("record_index", "rec"))
    cols = []
    for name, path, typ in fields:
        c = F.col("rec")
        for part in path[2:].split("."):
            c = c.getField(part)
        cols.append((c if typ == "string" else c.try_cast(typ)).alias(name))
    return exploded.select(*keep, F.col("record_index").cast("int").alias("record_index"), *cols)


def quarantine_of(parsed: DataFrame) -> DataFrame:
    """The parsed responses that give no records, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("response_id", "period", "reporterCode", "reason")


def flatten_payloads(
    responses: DataFrame,
    fields: Sequence[tuple[str, str, str]] = RECORD_FIELDS,
    keep: Sequence[str] = ("response_id",),
) -> DataFrame:
    """One row per record of each usable response, nested fields as flat columns.

    ``response_id`` names the response and ``record_index`` the record's
    0-based place in it. A missing field or JSON null gives NULL; text stays as
    given. This is a narrow, per-row transformation: parsing and exploding run
    inside the scan stage with no shuffle.
    """
    return records_of(parse_payloads(responses, keep, fields), fields, keep)


def payload_quarantine(responses: DataFrame) -> DataFrame:
    """The responses that give no records, with the reason, for re-requesting."""
    return quarantine_of(parse_payloads(responses))


def conform(df: DataFrame, fields: Sequence[tuple[str, str]] = EXTRACT_FIELDS) -> DataFrame:
    """Align an extract to one schema by name; absent columns are NULL, NaN is NULL."""
    have = dict(df.dtypes)
    exprs = []
    for name, typ in fields:
        q = quoted(name)
        if name not in have:
            e = f"CAST(NULL AS {typ})"
        elif have[name] != typ:
            e = f"TRY_CAST({q} AS {typ})"
        else:
            e = q
        if typ in ("double", "float"):
            e = f"nanvl({e}, CAST(NULL AS {typ}))"
        exprs.append(f"{e} AS {q}")
    return df.selectExpr(*exprs)


def union_extracts(*extracts: DataFrame, fields: Sequence[tuple[str, str]] = EXTRACT_FIELDS) -> DataFrame:
    """Append extracts by column name into one schema; repeats stay."""
    parts = [conform(e, fields) for e in extracts if e is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def discovered_fields(
    extracts: Iterable[DataFrame], known: Sequence[tuple[str, str]] = TRADE_FIELDS
) -> list[tuple[str, str]]:
    """The columns that any of the extracts brings: known ones in order, then others by name.

    Known columns keep their declared type. Another column keeps its type where all
    extracts agree on it; numbers of different types become DOUBLE, all else text.
    Names are told apart as Spark does, without regard to case.
    """
    found: dict[str, tuple[str, set[str]]] = {}
    for extract in extracts:
        for name, typ in extract.dtypes:
            found.setdefault(name.lower(), (name, set()))[1].add(typ)
    for name, _ in known:
        found.pop(name.lower(), None)

    def common(types: set[str]) -> str:
        if len(types) == 1:
            return next(iter(types))
        numbers = all(t in ("tinyint", "smallint", "int", "bigint", "float", "double") or t.startswith("decimal") for t in types)
        return "double" if numbers else "string"

    return [*known, *sorted((name, common(types)) for name, types in found.values())]


def merge_extracts(*extracts: DataFrame, known: Sequence[tuple[str, str]] = TRADE_FIELDS) -> DataFrame:
    """Append extracts whose columns differ, keeping every column that any of them brings.

    Nothing but the schemas is looked at to find the columns. Neither the order of
    extracts nor that of their columns matters; repeats stay.
    """
    return union_extracts(*extracts, fields=discovered_fields(extracts, known))


def product_filter(level: str | Sequence[str] | None) -> Column | None:
    """Product selection: ``AG<n>`` keeps codes of n characters; a list keeps those codes."""
    if level is None:
        return None
    if isinstance(level, str):
        up = level.upper()
        if up.startswith("AG") and up[2:].isdigit():
            return F.length("cmdCode") == int(up[2:])
        if up in ("ALL", "AG"):
            return None
        return F.col("cmdCode").isin(*[c.strip() for c in level.split(",")])
    return F.col("cmdCode").isin(*level)


def trade_selection(
    years: Iterable[int] | None = None,
    filters: Mapping[str, str] | None = DEFAULT_TRADE_FILTERS,
    product_level: str | Sequence[str] | None = DEFAULT_PRODUCT_LEVEL,
) -> Column:
    """The row predicate of a trade request, before the reporter lookup.

    Each filter is an exact equality, so it reaches the Parquet scan as a
    pushed filter. The period must read as a whole number among ``years``.
    """
    cond = F.lit(True)
    for name, value in (filters or {}).items():
        cond = cond & (F.col(name) == F.lit(value))
    prod = product_filter(product_level)
    if prod is not None:
        cond = cond & prod
    if years is not None:
        cond = cond & in_list(read_whole_int("period"), sorted({int(y) for y in years}))
    return cond


def select_trade(
    trade: DataFrame,
    reporter_codes: DataFrame,
    years: Iterable[int] | None = None,
    filters: Mapping[str, str] | None = DEFAULT_TRADE_FILTERS,
    product_level: str | Sequence[str] | None = DEFAULT_PRODUCT_LEVEL,
) -> DataFrame:
    """Trade rows of the requested years, reporters, products and filters.

    ``reporter_codes`` has one column ``reporterCode``; it is a dimension and is
    broadcast for a semi-join, so the facts are never shuffled. Partners are
    not filtered and repeats stay.
    """
    keep = trade.where(trade_selection(years, filters, product_level))
    codes = bounded_broadcast(reporter_codes.select("reporterCode").distinct())
    return keep.join(codes, "reporterCode", "left_semi").select(*trade.columns)


def filter_partners(trade: DataFrame, partners: Iterable[str] | DataFrame | None) -> DataFrame:
    """Keep rows whose ``partnerISO`` is listed, compared exactly.

    ``None`` or ``["all"]`` keeps every row, as does a table without
    ``partnerISO``. A DataFrame list is broadcast for a semi-join.
    """
    if "partnerISO" not in trade.columns:
        return trade
    if partners is None:
        return trade
    if isinstance(partners, DataFrame):
        keys = partners.select(F.col(partners.columns[0]).alias("partnerISO")).where(F.col("partnerISO").isNotNull()).distinct()
        return trade.join(counted_broadcast(keys), "partnerISO", "left_semi").select(*trade.columns)
    items = list(partners)
    if items == ["all"]:
        return trade
    return trade.where(F.col("partnerISO").isin(*items))


def derive_year(trade: DataFrame, source: str = "period", name: str = "year") -> DataFrame:
    """Replace ``period`` in place by ``year``: the period read as a whole number, else NULL."""
    src = source if source in trade.columns else name
    cols = [read_whole_int(F.col(c)).alias(name) if c == src else F.col(c) for c in trade.columns]
    return trade.select(*cols)


def slice_grid(reporter_codes: DataFrame, years: Iterable[int]) -> DataFrame:
    """Every ``(year, reporterCode)`` slice a run should hold.

    Each distinct code is expanded over the year list with a generator, so no
    join (cross or otherwise) is planned.
    """
    ys = sorted({int(y) for y in years})
    codes = reporter_codes.select("reporterCode").where(F.col("reporterCode").isNotNull()).distinct()
    grid = codes.select(F.explode(F.array(*[F.lit(y) for y in ys])).alias("year"), "reporterCode")
    return grid.select(F.col("year").cast("int").alias("year"), "reporterCode")


def slice_coverage(grid: DataFrame, trade: DataFrame) -> DataFrame:
    """Records per slice of the grid; empty slices get 0 and status ``empty``.

    Records are counted per ``(period read as a whole number, reporterCode)``
    with map-side combining, so only one small row per slice is shuffled;
    codes outside the grid are not counted.
    """
    counts = (
        trade.select(read_whole_int("period").alias("year"), "reporterCode")
        .where(F.col("year").isNotNull())
        .groupBy("year", "reporterCode")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    j = grid.join(counts, ["year", "reporterCode"], "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    return j.select(
        F.col("year").cast("int").alias("year"),
        "reporterCode",
        records.alias("records"),
        F.when(records == 0, F.lit("empty")).otherwise(F.lit("ok")).alias("status"),
    )
