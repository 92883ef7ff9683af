"""Recovery of JSON objects and CSV rows from malformed lines rejected during ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from grandstand.functions.columns import let, with_pushdown_barrier
from grandstand.functions.csv_text import csv_fields
from grandstand.functions.json_text import STRING, depths
from grandstand.functions.text import trim

# Matches an object in the output of ``_mark_nesting_boundaries``, capturing its complete members
# (group 1) and its terminator (group 2).
_VALUE_PATTERN = (
    rf"(?:{STRING}|[{{\[][^\n]*+\n|true|false|null|[-+.0-9eE]++(?=\s*[,}}]))"
)
_ENTRY_PATTERN = rf"\s*{STRING}\s*:\s*{_VALUE_PATTERN}"
_OBJECT_PATTERN = (
    rf"\n\n(\{{(?:{_ENTRY_PATTERN}(?:\s*,{_ENTRY_PATTERN})*+)?+)(\s*+,?\s*+\}})?"
)

# A line is truncated at the start if its first object is a key's value or is nested in two arrays.
_TRUNCATED_START_PATTERN = r'\A[^{]*(?:"\s*+:[\s\[]*+|\[\s*+\[\s*+|\}\s*+,\s*+)\{'


def recover_json_objects(lines: DataFrame) -> DataFrame:
    """Return one row per object found in a line, with a repaired but unvalidated ``line_text``.

    Only top-level objects and direct elements of a top-level array are recovered, however deeply
    their values are nested. Content inside a malformed object is never treated as another object.

    ``part_no`` numbers the objects in a line, and ``repair`` names the defect: ``cut_off``,
    ``single_quotes``, ``trailing_comma``, ``in_array``, ``run_together`` or ``stray_text``.
    Missing data is never inferred. A truncated object keeps only its complete members, and a
    trailing number is dropped because it may have lost digits.
    """
    text, part = col("_text"), col("_part")
    normalized = lines.withColumn("_text", _normalize_quotes(trim("line_text")))
    parts = normalized.withColumn(
        "_parts",
        regexp_extract_all(_mark_nesting_boundaries(text), lit(_OBJECT_PATTERN), 0),
    )
    parts = with_pushdown_barrier(parts, "_parts").select(
        "*", posexplode("_parts").alias("part_no", "_part")
    )

    members = regexp_extract(part, _OBJECT_PATTERN, 1)
    terminator = regexp_extract(part, _OBJECT_PATTERN, 2)
    repair = (
        when(terminator == "", "cut_off")
        .when(text != trim("line_text"), "single_quotes")
        .when(terminator.contains(","), "trailing_comma")
        .when(text.rlike(r"\A\[\s*\{"), "in_array")
        .when(size("_parts") > 1, "run_together")
        .otherwise("stray_text")
    )
    repaired = parts.withColumns(
        {"repair": repair, "line_text": concat(members, lit("}"))}
    )
    return repaired.select(
        *lines.columns, (col("part_no") + 1).alias("part_no"), "repair"
    )


def recover_csv_rows(lines: DataFrame, num_fields: int) -> DataFrame:
    """Recover rejected, numbered CSV lines that have ``num_fields`` ``fields`` after one repair.

    ``repair`` is ``semicolons`` (used as delimiters), ``trailing_comma`` or ``line_break`` (inside
    a quoted field). A row that continues on the next line is reported under its first line number.
    """
    line = col("line_text")
    next_line = col("_following")
    original_fields = col("_fields")
    next_lines = lines.select("file_name", col("line_no") - 1, "line_text")
    join_keys = ["file_name", "line_no"]
    paired = lines.join(next_lines.toDF(*join_keys, "_following"), join_keys, "left")

    def swap_delimiters(text: Column) -> Column:
        return translate(text, ",;", ";,")

    def parse_multiline(continuation: Column) -> Column:
        in_quotes = size(csv_fields(concat(line, lit(",")))) == size(original_fields)
        return when(in_quotes, csv_fields(concat(line, lit("\n"), continuation)))

    candidates = [
        ("semicolons", transform(csv_fields(swap_delimiters(line)), swap_delimiters)),
        ("trailing_comma", csv_fields(regexp_replace(line, r",\z", ""))),
        ("line_break", parse_multiline(next_line)),
        # Some producers also omit the closing quote.
        (
            "line_break",
            parse_multiline(regexp_replace(next_line, r'\A([^",]*),', '$1",')),
        ),
    ]
    valid_repairs = (
        when(
            size(row) == num_fields,
            struct(lit(name).alias("repair"), row.alias("fields")),
        )
        for name, row in candidates
    )
    parsed = paired.withColumn("_fields", csv_fields(line)).withColumn(
        "_row", coalesce(*valid_repairs)
    )
    return (
        with_pushdown_barrier(parsed, "_row")
        .filter(col("_row").isNotNull())
        .select(*join_keys, "_row.*")
    )


def _mark_nesting_boundaries(text: Column) -> Column:
    """Return the text from its first brace, with newlines marking nesting boundaries for a regex.

    Two newlines are inserted before each top-level object, and one after each of its nested values.
    """
    from_first_brace = regexp_extract(translate(text, "\n", "\r"), r"(?s)\{.*", 0)
    recoverable = when(text.rlike(_TRUNCATED_START_PATTERN), "").otherwise(
        from_first_brace
    )
    tokens = regexp_extract_all(
        recoverable, lit(rf'(?s)(?:{STRING}|[^"{{}}\[\]]++)++|[^"]|.+'), 0
    )

    def mark_token(token: Column, depth: Column) -> Column:
        prefix = when((token == "{") & (depth == 0), "\n\n")
        suffix = when(token.isin("}", "]") & (depth == 2), "\n")
        return concat_ws("", prefix, token, suffix)

    return array_join(
        let(tokens, lambda tokens: zip_with(tokens, depths(tokens), mark_token)), ""
    )


def _normalize_quotes(text: Column) -> Column:
    """Convert single-quoted JSON to double quotes, preserving apostrophes inside strings."""
    escaped = regexp_replace(text, r'(?<!\\)"', r'\\"')
    quote_pattern = r"(?<=[{\[,:] ?)'|(?<![^\\]\\)'(?=\s*(?:[:,}\]]|\z))"
    normalized = replace(
        regexp_replace(escaped, quote_pattern, '"'), lit("\\'"), lit("'")
    )
    return when(text.rlike(r"\A\[?\s*\{\s*'"), normalized).otherwise(text)
