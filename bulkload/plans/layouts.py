"""Feed layouts from text: migrations that users supply at run time.

A layout says in TOML how a landed table is typed, matched, checked and turned into
grants; ``layouts.toml`` beside this module explains each key and describes the three
standard feeds. Expressions are Spark SQL. Spark itself resolves them against the table's
and the store's columns before anything runs, so a faulty layout is refused with its
reason while the others load.
"""

from __future__ import annotations

import tomllib
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.functions import text as TX
from bulkload.plans.classify import union_all
from bulkload.plans.feeds import FeedSpec
from bulkload.plans.upload_order import UploadOrderLoad
from bulkload.session import new_run_dir
from bulkload.sources.sinks import write_table
from bulkload.sources.tables import tables

STANDARD = Path(__file__).with_name("layouts.toml")
KEYS = {
    "table", "columns", "strip", "derived", "copies", "copies_or_null", "stored", "stored_or_null",
    "stored_only", "required", "resource", "role", "role_or_null", "grant",
}
NEEDED = ("table", "columns", "copies", "stored", "resource", "grant")
REGISTERED = "registered struct<service_name: string, resource_type: string, resource_name: string>"


class FaultyLayout(ValueError):
    """A layout that can't run, and why."""


def typed_column(name: str, kind: str | list[str], strip: bool) -> tuple[F.Column, F.Column]:
    """(value, whether the text doesn't fit the type) of a column that landed as text."""
    text, never = F.col(name), F.lit(False)
    if isinstance(kind, list):
        return text, ~TX.is_label(text, kind)
    if kind == "string":
        return TX.trim_spaces(text) if strip else text, never
    value = TX.parse_int32(text) if kind == "int" else text.try_cast(kind)
    return value, text.isNotNull() & value.isNull()


def _as_list(value) -> tuple:
    return tuple(value) if isinstance(value, list) else (value,)


def build_spec(name: str, layout: dict) -> FeedSpec:
    """The layout as a description that the load plans run."""
    columns, strip = layout["columns"], layout.get("strip", ())
    resource, grant = _as_list(layout["resource"]), layout["grant"]

    def prepare(df: DataFrame) -> DataFrame:
        typed = {c: typed_column(c, kind, c in strip) for c, kind in columns.items()}
        out = df.select(*columns, S.SRC_FILE, S.RECEIVED_AT)
        return out.withColumns({f"bad_{c}": bad for c, (_, bad) in typed.items()}).withColumns({c: value for c, (value, _) in typed.items()})

    def to_grants(accepted: DataFrame, resources: DataFrame, extra=()) -> DataFrame:
        if len(resource) == 1:
            timed = ["since"] if "since" in resources.columns else []
            kinds = resources.select(F.struct(*S.RESOURCE_COLUMNS).alias("registered"), *timed).distinct()
            if any("registered" in text for text in grant.values()):
                accepted = accepted.join(kinds, F.col(resource[0]) == F.col("registered.resource_name"))
                accepted = accepted.where(F.col("since") <= F.col("t")) if timed else accepted
        made = [F.expr(grant[f.name]).cast(f.dataType).alias(f.name) for f in S.GRANT_SCHEMA]
        return accepted.select("src_file", *made, *extra)

    return FeedSpec(
        name=name,
        columns=tuple(columns),
        group_columns=tuple(columns),
        dedupe_strict=tuple(layout["copies"]),
        dedupe_null_safe=tuple(layout.get("copies_or_null", ())),
        present_on=tuple((row, store) for store, row in layout["stored"].items()),
        present_null_safe=tuple(layout.get("stored_or_null", ())),
        present_scope=next(iter(layout.get("stored_only", {}).items()), None),
        required=tuple(layout.get("required", ())),
        resource_name_column=resource[0] if len(resource) == 1 else None,
        resource_triple=resource if len(resource) > 1 else None,
        role_column=layout.get("role"),
        role_optional=layout.get("role_or_null", False),
        derived=tuple((new, next(iter(columns)), lambda _, text=text: F.expr(text)) for new, text in layout.get("derived", {}).items()),
        prepare=prepare,
        to_grants=to_grants,
        reject_columns=tuple(columns),
    )


def _resolve(frame: DataFrame, text: str, what: str) -> str:
    """The type of an expression over ``frame``; a fault if Spark can't resolve it."""
    try:
        return frame.select(F.expr(text)).dtypes[0][1]
    except AnalysisException as error:
        raise FaultyLayout(f"{what}: {error.getCondition()} in {' '.join(text.split())}") from None


def check_layout(layout: dict, landed: DataFrame) -> None:
    """Raise ``FaultyLayout`` unless every column and expression resolves and the grant columns are whole."""
    spark = landed.sparkSession
    if missing := [c for c in layout["columns"] if c not in landed.columns]:
        raise FaultyLayout(f"{layout['table']} has no column {missing[0]}")
    kinds = {c: "string" if isinstance(kind, list) else kind for c, kind in layout["columns"].items()}
    try:
        typed = spark.createDataFrame([], ", ".join(f"`{c}` {kind}" for c, kind in kinds.items()))
    except Exception as error:
        raise FaultyLayout(f"columns: a type is unknown: {type(error).__name__}") from None
    for new, text in layout.get("derived", {}).items():
        kinds[new] = _resolve(typed, text, f"derived {new}")

    def known(what: str, names, among) -> None:
        if unknown := [c for c in names if c not in among]:
            raise FaultyLayout(f"{what}: unknown column {unknown[0]}")

    for key in ("strip", "copies", "copies_or_null", "required"):
        known(key, layout.get(key, ()), layout["columns"])
    known("stored", layout["stored"].values(), kinds)
    for key in ("stored", "stored_only", "grant"):
        known(key, layout.get(key, {}), S.GRANT_COLUMNS)
    matched = set(layout["stored"].values())
    known("stored_or_null", layout.get("stored_or_null", ()), matched)
    if len(_as_list(layout["resource"])) not in (1, 3) or len(layout.get("stored_only", {})) > 1:
        raise FaultyLayout("resource takes a name or three columns, stored_only one value")
    known("resource", _as_list(layout["resource"]), layout["columns"])
    known("role", _as_list(layout.get("role", [])), layout["columns"])
    store = dict(spark.createDataFrame([], S.GRANT_SCHEMA).dtypes)
    for column, row in layout["stored"].items():
        if kinds[row] != store[column]:
            raise FaultyLayout(f"stored: {column} is {store[column]}, {row} is {kinds[row]}")
    # Rows that match the same stored grants make one grant, so only matched columns tell what it holds.
    fields = [f"`{c}` {kinds[c]}" for c in sorted(matched)]
    events = spark.createDataFrame([], ", ".join(fields + [REGISTERED] * isinstance(layout["resource"], str)))
    for column, kind in store.items():
        if column not in layout["grant"]:
            raise FaultyLayout(f"grant: {column} is left out")
        if (got := _resolve(events, layout["grant"][column], f"grant {column}")) not in (kind, "void"):
            raise FaultyLayout(f"grant: {column} is {kind}, not {got}")


def read_layouts(spark: SparkSession, root: str, text: str) -> tuple[dict[str, tuple[FeedSpec, DataFrame]], dict[str, str]]:
    """(layouts that can run with their landed rows, reasons why others can't); text that isn't TOML is an error."""
    good, faults, t = {}, {}, tables(spark, root)
    for name, layout in tomllib.loads(text).items():
        try:
            if not isinstance(layout, dict) or not all(key in layout for key in NEEDED):
                raise FaultyLayout(f"a layout needs {', '.join(NEEDED)}")
            if unknown := layout.keys() - KEYS:
                raise FaultyLayout(f"unknown key {min(unknown)}")
            try:
                landed = t.table(layout["table"])
            except AnalysisException:
                raise FaultyLayout(f"no table {layout['table']}") from None
            check_layout(layout, landed)
            good[name] = build_spec(name, layout), landed
        except FaultyLayout as fault:
            faults[name] = str(fault)
    return good, faults


def run_supplied_migrations(spark: SparkSession, root: str, text: str | None = None, out: str | None = None) -> DataFrame:
    """Load each layout's files in upload order, each starting from the store as given; one row per appended grant.

    ``text`` holds the layouts, by default those of the standard feeds. Under ``out`` lie
    ``layouts`` (whether each one runs, and why not), written before anything loads, and for
    each layout its rejects, report and ``files``: which were refused for a value of the
    wrong type, and in which column.
    """
    t, out = tables(spark, root), out or new_run_dir(spark, "supplied-migrations")
    good, faults = read_layouts(spark, root, STANDARD.read_text(encoding="utf-8") if text is None else text)
    verdicts = [(name, None) for name in good] + list(faults.items())
    write_table(spark.createDataFrame(verdicts, "layout string, fault string"), f"{out}/layouts")
    kind = "layout string, " + ", ".join(f"{c} {k}" for c, k in spark.createDataFrame([], S.GRANT_SCHEMA).dtypes) + ", src_file string"
    parts = [spark.createDataFrame([], kind)]
    for name, (spec, landed) in good.items():
        load = UploadOrderLoad([(spec, landed)], t.grants, t.resources, t.roles)
        place = load.write(f"{out}/{name}", f"{out}/{name}/store")
        write_table(load.files, f"{out}/{name}/files")
        schema = load.appended().schema
        load.stages.drop()
        grants = spark.read.schema(schema).parquet(place["appended"])
        parts.append(grants.select(F.lit(name).alias("layout"), *S.GRANT_COLUMNS, "src_file"))
    return union_all(parts)
