"""Raw JSON log lines: parse with the declared schema and split off bad lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from starloom.schemas import LISTEN_LOG

STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_object(text: Column, parsed: Column) -> Column:
    """Whether a text, whose ``try_parse_json`` is ``parsed``, is exactly one JSON object."""
    # Wrapping the text in [] and counting elements rejects content after the object.
    return (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & F.schema_of_variant(parsed).startswith("OBJECT")


def _is_number_or_null(parsed: Column, path: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))
    return F.coalesce(kind.rlike("^(VOID|BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"), F.lit(True))


def parse_json_line(value: str | Column, schema: StructType = LISTEN_LOG) -> tuple[Column, Column]:
    """``(record, good)`` for one JSON text per row.

    ``record`` is a struct with the declared fields.  ``good`` is false when
    the text is not exactly one JSON object, or when a field of a numeric type
    holds anything but a JSON number or null (for example a quoted number).
    Numbers may be written in any way, such as ``1.5e12``; one that its type
    cannot hold is NULL.  Unknown fields are ignored and missing ones are NULL;
    neither makes a line bad.
    """
    v = F.col(value) if isinstance(value, str) else value
    numeric = [f.name for f in schema.fields if isinstance(f.dataType, NumericType)]
    texts = F.from_json(v, StructType([StructField(f.name, StringType() if f.name in numeric else f.dataType) for f in schema.fields]), STRICT)

    def field(f: StructField) -> Column:
        text = texts.getField(f.name)
        if f.name not in numeric:
            return text.alias(f.name)
        return F.coalesce(text.try_cast(f.dataType), text.try_cast("double").try_cast(f.dataType)).alias(f.name)

    parsed = F.try_parse_json(v)
    good = is_one_object(v, parsed)
    for name in numeric:
        good = good & _is_number_or_null(parsed, f"$.{name}")
    return F.struct(*map(field, schema.fields)), F.coalesce(good, F.lit(False))


def split_log_lines(lines: DataFrame, value: str = "value", schema: StructType = LISTEN_LOG,
                    keep: tuple[str, ...] = ("file_name", "line_no")) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)`` rows of raw log lines.

    ``good`` has the ``keep`` columns followed by the parsed fields; ``bad``
    has the ``keep`` columns and the unchanged text.  Both come from one
    projection of the same scan, so a caller can write them in one pass.
    """
    record, good = parse_json_line(value, schema)
    marked = lines.select(*keep, F.col(value), record.alias("_r"), good.alias("_good"))
    ok = marked.where("_good").select(*keep, *[F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields])
    bad = marked.where(~F.col("_good")).select(*keep, F.col(value))
    return ok, bad


def map_json_line(value: str | Column, schema: StructType, paths: dict[str, str] | None = None) -> tuple[Column, Column]:
    """``(record, good)`` of a JSON text, each field of ``schema`` filled from its JSON path (by default ``$.<name>``).

    ``good`` is false when the text is not exactly one JSON object, or when the
    path of a numeric field finds anything but null or a number that the type
    holds exactly (whole, for integer types). A path that finds nothing gives
    NULL. Names are case-sensitive.
    """
    v = F.col(value) if isinstance(value, str) else value
    parsed = F.try_parse_json(v)
    good, fields = is_one_object(v, parsed), []
    for f in schema.fields:
        path = (paths or {}).get(f.name, f"$.{f.name}")
        found = F.try_variant_get(parsed, path, f.dataType.simpleString())
        fields.append(found.alias(f.name))
        if isinstance(f.dataType, NumericType):
            number = F.try_variant_get(parsed, path, "double")
            held = F.when(number.isNotNull(), F.coalesce(found.cast("double") == number, F.lit(False))).otherwise(F.lit(True))
            good = good & _is_number_or_null(parsed, path) & held & (F.coalesce(F.abs(number), F.lit(0.0)) < float("inf"))
    return F.struct(*fields), F.coalesce(good, F.lit(False))
