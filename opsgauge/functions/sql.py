"""DuckDB spellings of the column functions.

Beside each ``queries`` module, an ``sql`` module states the same results as DuckDB SQL over the archive's tables,
in the plainest way and with the default settings written out. No job runs it; the tests compare against it.
"""

TODAY = "DATE '2024-01-30'"
AS_OF = "TIMESTAMP '2024-01-30 23:59:59'"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def when_matching(text: str, pattern: str, value: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END"


def parse_iso_time(text: str) -> str:
    pattern = rf"{_DATE_PATTERN}T{_TIME_PATTERN}(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)"
    return when_matching(
        text, pattern, f"make_timestamp(epoch_us(try_cast({text} AS TIMESTAMPTZ)))"
    )


def parse_plain_time(text: str) -> str:
    return when_matching(
        text, f"{_DATE_PATTERN} {_TIME_PATTERN}", f"try_cast({text} AS TIMESTAMP)"
    )


def parse_probe_time(text: str) -> str:
    return when_matching(
        text,
        rf"{_DATE_PATTERN} {_TIME_PATTERN}\.\d{{6}} UTC",
        f"try_cast(left({text}, 26) AS TIMESTAMP)",
    )


def parse_epoch_millis(millis: str) -> str:
    return f"make_timestamp({millis} // 1000 * 1000000)"


def parse_decimal(text: str) -> str:
    return when_matching(text, r"[+-]?\d+(\.\d+)?", f"try_cast({text} AS DOUBLE)")


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def ratio(numerator: str, denominator: str, places: int) -> str:
    """A quotient of whole numbers, rounded half away from zero in integer arithmetic."""
    top = f"({numerator})::HUGEINT"
    bottom = f"nullif(({denominator})::HUGEINT, 0)"
    return f"(sign({top}) * ((2 * {10**places} * abs({top}) + {bottom}) // (2 * {bottom})))::DOUBLE / {10**places}"


def to_fixed_point(value: str) -> str:
    """A number as the whole count of 1e-12 that it prints as."""
    return f"(({value})::VARCHAR::DECIMAL(25, 12) * 1000000000000::DECIMAL(13, 0))::HUGEINT"


def rounded(value: str, places: int) -> str:
    return ratio(to_fixed_point(value), "1000000000000", places)


def mean(value: str, places: int) -> str:
    return ratio(
        f"sum({to_fixed_point(value)})",
        f"count({value})::HUGEINT * 1000000000000",
        places,
    )


def mean_of_ratios(value: str, places: int) -> str:
    to_eleven_places = f"(sum({to_fixed_point(value)}) + 5 * count({value})) // (10 * nullif(count({value}), 0))"
    return ratio(to_eleven_places, "100000000000", places)


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def percent_where(condition: str, places: int) -> str:
    return ratio(f"100 * {count_where(condition)}", "count(*)", places)


def total(value: str) -> str:
    return f"coalesce(sum({value}), 0)::BIGINT"


def score_health(score: str) -> str:
    return f"CASE WHEN {score} < 50 THEN 'CRITICAL' WHEN {score} < 70 THEN 'DEGRADED' ELSE 'HEALTHY' END"


def loss_health(loss: str) -> str:
    return f"CASE WHEN {loss} > 2 THEN 'CRITICAL' WHEN {loss} > 1 THEN 'DEGRADED' ELSE 'HEALTHY' END"


def checkin_risk(days: str) -> str:
    return f"CASE WHEN {days} > 30 THEN 'HIGH' WHEN {days} > 7 THEN 'MEDIUM' ELSE 'LOW' END"


def place(order: str, within: str = "") -> str:
    """The row number in an order in which null sorts lowest."""
    terms = (
        f"{term} NULLS LAST" if term.endswith(" DESC") else f"{term} NULLS FIRST"
        for term in order.split(", ")
    )
    return f"row_number() OVER ({within and f'PARTITION BY {within}'} ORDER BY {', '.join(terms)})"


def with_rank(
    query: str, order: str, within: str = "", limit: int | None = None
) -> str:
    """A query's rows with their ``rank_no``, optionally only the first."""
    numbered = f"SELECT *, {place(order, within)} AS rank_no FROM ({query})"
    return f"{numbered} QUALIFY rank_no <= {limit}" if limit else numbered


def union(*queries: str) -> str:
    return " UNION ALL BY NAME ".join(f"({query})" for query in queries)
