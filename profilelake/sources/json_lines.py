"""Parse profile JSON lines with the declared schema, strictly and on the JVM.

Each line is parsed once into Spark's VARIANT type. Unlike the JSON reader, the variant parser
rejects single quotes, NaN and duplicate keys, and it records each value's JSON kind, so a field
holding text where a number belongs can be told apart from a missing one. A line is

* blank when it holds only JSON white space: it yields no object;
* valid when it is one JSON object, or one array whose elements are all objects;
* malformed otherwise: it yields one object with every field null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilelake.schema import PROFILE_FIELDS

JSON_WHITESPACE = " \t\r\n"


def _kind(value: Column) -> Column:
    """The variant's type name: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT..."""
    return F.schema_of_variant(value)


def _is_object(value: Column) -> Column:
    return _kind(value).startswith("OBJECT")


def _classified(lines: DataFrame, line: str, keep: list[str]) -> DataFrame:
    """The `keep` columns with the line's structure: _blank, _valid and _objects.

    `_objects` is an array of variant objects: empty for a blank line, one null element for a
    malformed line. The line is parsed wrapped in brackets, so text trailing a value makes it
    invalid instead of being ignored; a line with a bracket of its own could close that wrap, so
    it must also parse as an object's value. Of a name that an object repeats, the last value
    counts. Each step is its own projection so that Spark parses a
    line once, however often the parsed value is used.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    text = F.btrim(F.col(line), F.lit(JSON_WHITESPACE))
    staged = lines.select(*keep, text.alias("_text"))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), F.col("_text"), F.lit("}")))
    in_array = F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit("]")))
    one_value = ~F.contains("_text", F.lit("]")) | in_object.isNotNull()
    staged = staged.select(*keep, "_text", F.when(one_value, in_array).alias("_wrapped"))
    staged = staged.select(
        *keep, "_text", F.try_variant_get("_wrapped", "$", "array<variant>").alias("_top")
    )
    staged = staged.select(
        *keep,
        (F.col("_text") == "").alias("_blank"),
        (F.size("_top") == 1).alias("_single"),
        (F.col("_text").startswith("{") & F.col("_text").endswith("}")).alias("_braces"),
        (F.col("_text").startswith("[") & F.col("_text").endswith("]")).alias("_brackets"),
        F.get("_top", 0).alias("_value"),
    )
    staged = staged.select(
        *keep,
        "_blank",
        "_value",
        F.coalesce(F.col("_single") & F.col("_braces"), F.lit(False)).alias("_is_object"),
        F.when(F.col("_single") & F.col("_brackets"), F.try_variant_get("_value", "$", "array<variant>")).alias(
            "_array"
        ),
    )
    valid_array = F.coalesce(F.forall("_array", _is_object), F.lit(False))
    staged = staged.select(*keep, "_blank", "_value", "_is_object", "_array", valid_array.alias("_valid_array"))
    objects = (
        F.when(F.col("_blank"), F.array().cast("array<variant>"))
        .when(F.col("_is_object"), F.array("_value"))
        .when(F.col("_valid_array"), F.col("_array"))
        .otherwise(F.array(F.lit(None).cast("variant")))
    )
    return staged.select(
        *keep,
        F.coalesce(F.col("_blank"), F.lit(False)).alias("_blank"),
        (F.col("_is_object") | F.col("_valid_array")).alias("_valid"),
        objects.alias("_objects"),
    )


def field_value(obj: Column, name: str) -> Column:
    """The variant value of a top-level key of an object; null when the key is absent."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def typed_field(value: Column, dtype: T.DataType) -> Column:
    """A field's variant value as the declared type when its JSON kind fits, else null.

    A bigint takes a JSON integer; a double takes any JSON number; a string takes JSON text.
    Absent keys and JSON null give null as well.
    """
    kind = _kind(value)
    if isinstance(dtype, T.LongType):
        return F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    if isinstance(dtype, T.DoubleType):
        fits = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        return F.when(fits, F.try_variant_get(value, "$", "double"))
    if isinstance(dtype, T.StringType):
        return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    raise TypeError(f"no JSON mapping for {dtype}")


def _is_integer(kind: Column) -> Column:
    """Whether a variant's type name is that of a JSON integer. One beyond 64 bits is held as a
    decimal of 19 or more digits without a fraction, and no other short number is."""
    return (kind == "BIGINT") | kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$")


def field_kind(value: Column, dtype: T.DataType) -> Column:
    """'absent', 'null', 'wrong_kind' or 'present_ok' for a field's variant value.

    An integer beyond 64 bits is of the right kind for a bigint field, though its value cannot
    be kept.
    """
    kind = _kind(value)
    if isinstance(dtype, T.LongType):
        fits = _is_integer(kind)
    elif isinstance(dtype, T.DoubleType):
        fits = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    else:
        fits = kind == "STRING"
    return (
        F.when(value.isNull(), "absent")
        .when(kind == "VOID", "null")
        .when(fits, "present_ok")
        .otherwise("wrong_kind")
    )


def explode_objects(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per parsed object: the `keep` columns, `element` and the variant `obj`.

    Blank lines give no row and a malformed line one row with a null `obj`; `element` is the
    0-based position in an array, 0 otherwise. The outer explode keeps Catalyst from inferring
    a filter on the parsed array and pushing it, with the parse, below the projections; the
    rows without objects are dropped by a filter on the generator's own output instead.
    """
    keep = keep or []
    classified = _classified(lines, line, keep)
    exploded = classified.select(*keep, F.posexplode_outer("_objects").alias("element", "obj"))
    return exploded.where(F.col("element").isNotNull()).withColumn("element", F.col("element").cast("bigint"))


def _field_values(objects: DataFrame, keep: list[str]) -> DataFrame:
    """The `keep` columns and each declared field's variant value, in its own projection."""
    return objects.select(*keep, *[field_value(F.col("obj"), name).alias(name) for name, _ in PROFILE_FIELDS])


# Typed values of one object as Spark's JSON reader yields them; the text fields are read as
# VARIANT so their JSON kind can still be checked.
_VALUE_SCHEMA = T.ArrayType(
    T.StructType(
        [T.StructField(n, T.VariantType() if isinstance(t, T.StringType) else t) for n, t in PROFILE_FIELDS]
    )
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def _variant_values(obj: Column) -> Column:
    """The struct of `_VALUE_SCHEMA` for one variant object, from the variant alone."""
    return F.struct(
        *[
            (field_value(obj, n) if isinstance(t, T.StringType) else typed_field(field_value(obj, n), t)).alias(n)
            for n, t in PROFILE_FIELDS
        ]
    )


def parse_profiles(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parse JSON lines into the 41 declared profile fields, in export order.

    An object gives one row, an array one row per element, a blank line none and a malformed
    line one all-null row. Values of the wrong JSON kind are null; extra fields are dropped.
    The `keep` columns of the line, and `element` when requested, come first.

    The strict variant parse decides what a line is; the typed values of a valid line come from
    Spark's JSON reader, which is faster than reading 41 fields out of a variant. A valid line
    on which the two parsers disagree about the objects takes its values from the variant.
    """
    return parse_with_status(lines, line, keep).drop("malformed")


def parse_with_status(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """`parse_profiles` with a `malformed` column after the `keep` columns: true on the one
    all-null row of a malformed line, so a single parse can feed a quarantine as well."""
    keep = keep or []
    carried = [c for c in keep if c != "element"]
    renamed = lines.withColumnRenamed(line, "_line")
    carried_in = [("_line" if c == line else c) for c in carried]
    classified = _classified(renamed, "_line", [*dict.fromkeys([*carried_in, "_line"])])
    staged = classified.select(
        *carried_in,
        "_blank",
        "_valid",
        "_objects",
        F.from_json("_line", _VALUE_SCHEMA, _STRICT_JSON).alias("_parsed"),
    )
    agree = F.col("_valid") & (F.size("_parsed") == F.size("_objects"))
    values = (
        F.when(F.col("_blank"), F.array().cast(_VALUE_SCHEMA))
        .when(agree, F.col("_parsed"))
        .when(F.col("_valid"), F.transform("_objects", _variant_values))
        .otherwise(F.array(F.lit(None).cast(_VALUE_SCHEMA.elementType)))
    )
    malformed = ~F.col("_blank") & ~F.col("_valid")
    exploded = staged.select(*carried_in, malformed.alias("malformed"), F.posexplode_outer(values).alias("element", "_o"))
    exploded = exploded.where(F.col("element").isNotNull()).withColumn("element", F.col("element").cast("bigint"))
    if line in carried:
        exploded = exploded.withColumnRenamed("_line", line)
    fields = []
    for name, dtype in PROFILE_FIELDS:
        value = F.col("_o")[name]
        fields.append((typed_field(value, dtype) if isinstance(dtype, T.StringType) else value).alias(name))
    return exploded.select(*keep, "malformed", *fields)


def corrupt_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Rows whose line is neither blank nor a JSON object or array of objects, unchanged."""
    columns = lines.columns
    objects = explode_objects(lines, line, columns)
    return objects.where(F.col("obj").isNull()).select(*columns)


def unexpected_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Top-level keys outside the 41 profile fields: `field` and the `objects` holding it."""
    known = [name for name, _ in PROFILE_FIELDS]
    objects = explode_objects(lines, line).where(F.col("obj").isNotNull())
    keys = objects.select(
        F.explode(F.map_keys(F.try_variant_get("obj", "$", "map<string,variant>"))).alias("field")
    )
    return (
        keys.where(~F.col("field").isin(known))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("objects"))
    )


def field_conformance(lines: DataFrame, line: str = "line") -> DataFrame:
    """Per declared field, the objects where it is absent, null, of the wrong kind, or fine.

    One aggregation pass counts all 41 fields; the per-field counts always add up to the number
    of objects of valid lines.
    """
    objects = explode_objects(lines, line).where(F.col("obj").isNotNull())
    outcomes = ["absent", "null", "wrong_kind", "present_ok"]
    values = _field_values(objects, [])
    kinds = values.select(*[field_kind(F.col(name), dtype).alias(name) for name, dtype in PROFILE_FIELDS])
    counts = kinds.agg(
        *[
            F.count_if(F.col(name) == outcome).alias(f"{name}__{outcome}")
            for name, _ in PROFILE_FIELDS
            for outcome in outcomes
        ]
    )
    stacked = ", ".join(
        f"'{name}', " + ", ".join(f"`{name}__{o}`" for o in outcomes) for name, _ in PROFILE_FIELDS
    )
    return counts.selectExpr(
        f"stack({len(PROFILE_FIELDS)}, {stacked}) AS (field, absent, nulls, wrong_kind, present_ok)"
    )


def _fields(objects: DataFrame) -> DataFrame:
    """The variant objects as `fields`, a map of their top-level names to variant values."""
    return objects.select(F.try_variant_get("obj", "$", "map<string,variant>").alias("fields"))


def inferred_fields(objects: DataFrame) -> DataFrame:
    """The top-level fields of the variant objects `obj`: field, type and n_values, the objects
    where the field is not null.

    A field whose values are all integers is bigint (double if one is beyond 64 bits), all numbers
    double, all true or false boolean; any other field, and one that is always null, is string.
    """
    entries = _fields(objects).select(F.explode("fields").alias("field", "value"))
    kinds = entries.select("field", _kind(F.col("value")).alias("kind"))
    number = F.col("kind").isin("BIGINT", "DOUBLE", "FLOAT") | F.col("kind").startswith("DECIMAL")
    counts = kinds.groupBy("field").agg(
        F.count_if(F.col("kind") != "VOID").alias("n_values"),
        F.count_if(F.col("kind") == "BIGINT").alias("integers"),
        F.count_if(number).alias("numbers"),
        F.count_if(F.col("kind") == "BOOLEAN").alias("booleans"),
    )
    dtype = (
        F.when(F.col("n_values") == 0, "string")
        .when(F.col("n_values") == F.col("integers"), "bigint")
        .when(F.col("n_values") == F.col("numbers"), "double")
        .when(F.col("n_values") == F.col("booleans"), "boolean")
        .otherwise("string")
    )
    return counts.select("field", dtype.alias("type"), "n_values")


def typed_objects(objects: DataFrame, types: dict[str, str]) -> DataFrame:
    """The variant objects `obj` as a table with a column of the given type per field.

    Column names that differ only in case cannot stand in one table, so the later ones get a
    number: `id` after `Id` becomes `id_2`.
    """
    taken: set[str] = set()
    columns = []
    for field, dtype in types.items():
        name, n = field, 1
        while name.lower() in taken:
            n += 1
            name = f"{field}_{n}"
        taken.add(name.lower())
        columns.append(F.try_variant_get(F.col("fields")[F.lit(field)], "$", dtype).alias(name))
    return _fields(objects).select(*columns)
