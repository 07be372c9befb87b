"""Raw JSON review deliveries: validation, landing, quarantine and field profiling.

A delivery is a table of ``file_name, line_no, arrived_at, line`` rows, one
per raw JSON line.  Values are read with ``from_json`` and the explicit source
schema; JSON types are checked on a VARIANT parse of the same line, because
``from_json`` silently turns a number into a string for a string field.  Both
parsers run in the JVM.

A line is valid when, after removing one leading byte-order mark and the
surrounding space, tab, CR and LF, it is a JSON object whose ``asin`` is a
non-empty string, whose ``overall`` is a JSON number from 1 to 5 and whose
``reviewText`` is a string with a visible character.  The first failing
check names the reject reason: ``not_json``, ``missing_asin``, ``bad_stars``
or ``blank_text``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import has_visible_text
from revlens.schema import REVIEW_COLUMNS, REVIEW_SOURCE_SCHEMA, SOURCE_FIELD_NAMES, STRING_FIELDS

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_TYPES = INTEGER_TYPES + ["FLOAT", "DOUBLE"]
INTEGER_ARRAY_TYPES = [f"ARRAY<{t}>" for t in INTEGER_TYPES] + ["ARRAY<VOID>"]

REJECT_REASONS = ["not_json", "missing_asin", "bad_stars", "blank_text"]


def stripped_line(line: str | Column = "line") -> Column:
    """The line without one leading byte-order mark and surrounding space, tab, CR and LF."""
    c = F.col(line) if isinstance(line, str) else line
    no_bom = F.regexp_replace(c, "^\ufeff", "")
    return F.btrim(no_bom, F.lit(" \t\r\n"))


def _is_number(t: Column) -> Column:
    return t.isin(NUMBER_TYPES) | t.startswith("DECIMAL")


def _type_of(v: Column, field: str) -> Column:
    """VARIANT type name of a top-level field: NULL when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Parse every line; adds ``is_object``, ``reason`` (NULL when valid) and the typed review fields.

    Rows keep ``file_name, line_no, arrived_at, line``; the review fields are
    NULL when missing or of the wrong JSON type.
    """
    # An object that repeats a key is valid JSON; its last value counts.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    s = F.col("_s")
    # The parser ignores what follows the first value.  Put into an array and into an object, a line
    # parses both times and gives one element only if nothing follows its own value.
    inside = F.try_parse_json(F.concat(F.lit("["), s, F.lit("]")))
    closed = F.try_parse_json(F.concat(F.lit('{"v":'), s, F.lit("}"))).isNotNull()
    found = F.struct(inside.alias("inside"), closed.alias("closed"), F.from_json(s, REVIEW_SOURCE_SCHEMA).alias("j"))
    # One-element generators keep the optimiser from copying the parsers into every expression that reads their result.
    columns = ["file_name", "line_no", "arrived_at", "line"]
    parsed = (lines.select(*columns, F.explode_outer(F.array(stripped_line("line"))).alias("_s"))
              .select(*columns, "_s", F.explode_outer(F.array(found)).alias("_f")))
    inside = F.col("_f.inside")
    v = F.when(F.col("_f.closed") & F.try_variant_get(inside, "$[1]", "variant").isNull(), F.try_variant_get(inside, "$[0]", "variant"))
    is_object = F.coalesce(s.startswith("{") & s.endswith("}") & F.col("_v").isNotNull(), F.lit(False))
    parsed = (parsed.select(*columns, "_s", F.col("_f.j").alias("_j"), F.explode_outer(F.array(v)).alias("_v"))
              .select("*", is_object.alias("is_object")))
    vv = F.col("_v")
    types = {f: _type_of(vv, f) for f in SOURCE_FIELD_NAMES}
    j = {f: F.col(f"_j.{f}") for f in SOURCE_FIELD_NAMES}

    fields = {f: F.when(types[f] == "STRING", j[f]) for f in STRING_FIELDS}
    fields["overall"] = F.when(_is_number(types["overall"]), j["overall"])
    fields["unixReviewTime"] = F.when(types["unixReviewTime"].isin(INTEGER_TYPES), j["unixReviewTime"])
    helpful_ok = types["helpful"].isin(INTEGER_ARRAY_TYPES) & ~F.exists(j["helpful"], lambda x: x.isNull())
    fields["helpful"] = F.when(helpful_ok, j["helpful"])

    asin_ok = F.coalesce((types["asin"] == "STRING") & (F.length(j["asin"]) > 0), F.lit(False))
    stars_ok = F.coalesce(_is_number(types["overall"]) & j["overall"].between(1.0, 5.0), F.lit(False))
    text_ok = F.coalesce((types["reviewText"] == "STRING") & has_visible_text(j["reviewText"]), F.lit(False))
    reason = (F.when(~F.col("is_object"), "not_json").when(~asin_ok, "missing_asin")
              .when(~stars_ok, "bad_stars").when(~text_ok, "blank_text"))
    return parsed.select("file_name", "line_no", "arrived_at", "line", "is_object", "_v",
                         reason.alias("reason"), *[fields[f].alias(f) for f in SOURCE_FIELD_NAMES])


def landing_review_id(file_name: str | Column = "file_name", line_no: str | Column = "line_no") -> Column:
    """Deterministic id of a delivered line, the same on every rerun.

    A 63-bit hash of (file_name, line_no) mapped to the negative range, so it
    never equals a corpus id (those are non-negative).
    """
    h = F.xxhash64(F.col(file_name) if isinstance(file_name, str) else file_name,
                   F.col(line_no) if isinstance(line_no, str) else line_no)
    return F.lit(-1).cast("long") - h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each (file_name, line_no) once; repeated deliveries of a line are identical copies."""
    return lines.dropDuplicates(["file_name", "line_no"])


def landed_rows(parsed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Valid parsed lines as review rows keyed by their delivery position, with the ``extra`` columns behind."""
    return (parsed.filter(F.col("reason").isNull())
            .select("file_name", "line_no", landing_review_id().alias("review_id"),
                    *[c for c in REVIEW_COLUMNS if c != "review_id"], *extra))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "arrived_at", "reason", "line")


def land_review_files(lines: DataFrame) -> DataFrame:
    """Valid delivered lines, each landed once, as review rows."""
    return landed_rows(parse_review_lines(distinct_lines(lines)))


def review_line_rejects(lines: DataFrame) -> DataFrame:
    """Delivered lines that cannot land, each once, with the first rule they break."""
    return rejected_rows(parse_review_lines(distinct_lines(lines)))


def line_field_report(lines: DataFrame) -> DataFrame:
    """Per top-level field of the JSON-object lines: presence, JSON nulls and wrong types.

    Each object is cast to ``map<string, variant>`` and exploded, so unknown
    fields are profiled as well; field names compare exactly.
    """
    parsed = parse_review_lines(distinct_lines(lines)).filter("is_object")
    fields = F.variant_get(F.col("_v"), "$", "map<string,variant>")
    entries = parsed.select(F.explode_outer(fields).alias("field", "value")).filter(F.col("field").isNotNull())
    t = F.schema_of_variant(F.col("value"))
    is_null = F.is_variant_null(F.col("value"))
    f = F.col("field")
    int_array = F.try_variant_get(F.col("value"), "$", "array<bigint>")
    right_type = (F.when(f.isin(STRING_FIELDS), t == "STRING")
                  .when(f == "overall", _is_number(t))
                  .when(f == "unixReviewTime", t.isin(INTEGER_TYPES))
                  .when(f == "helpful", t.isin(INTEGER_ARRAY_TYPES) & ~F.exists(int_array, lambda x: x.isNull())))
    known = f.isin(SOURCE_FIELD_NAMES)
    return (entries.groupBy("field")
            .agg(F.count(F.lit(1)).alias("n_present"),
                 F.count_if(is_null).alias("n_null"),
                 F.count_if(~is_null & ~F.coalesce(right_type, F.lit(True))).alias("_wrong"))
            .select("field", known.alias("known"), "n_present", "n_null",
                    F.when(known, F.col("_wrong")).alias("n_wrong_type")))
