"""Reading the inputs with declared schemas.

Every input is a Parquet dataset ``<base>/<name>.parquet`` (a file or a folder of
files).  Reads always use the declared schema, so Catalyst prunes columns and
pushes filters into the scan; before that, the file's own schema is checked so a
missing input or a column of another type fails the job instead of being
silently cast or nulled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from routeprio import schemas


class InputSchemaError(ValueError):
    """An input is missing, lacks a declared column or stores it with another type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, source: str) -> None:
    """Fail if a declared column is missing from ``found`` or has another type there."""
    stored = {field.name: field.dataType for field in found.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise InputSchemaError(f"{source}: column {field.name!r} is missing")
        if stored[field.name] != field.dataType:
            raise InputSchemaError(
                f"{source}: column {field.name!r} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, base_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one input with its declared schema."""
    declared = schemas.INPUTS[name]
    path = table_path(base_dir, name)
    if validate:
        try:
            found = spark.read.parquet(path).schema
        except Exception as exc:
            raise InputSchemaError(f"cannot read input {path}: {exc}") from exc
        check_schema(found, declared, path)
    return spark.read.schema(declared).parquet(path)


class Inputs:
    """The seven inputs of a refresh under one base folder.

    Each input is checked and declared on first use, so a report touching two
    tables never opens the other five.
    """

    def __init__(self, spark: SparkSession, base_dir: str, validate: bool = True) -> None:
        self.spark = spark
        self.base_dir = base_dir
        self.validate = validate
        self._frames: dict[str, DataFrame] = {}
        # Intermediate results computed once per set of inputs (see operators.scoring.live_scores).
        self.derived: dict[object, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> Inputs:
        """Inputs given as DataFrames, for example rows built in a test."""
        inputs = cls(spark, base_dir="", validate=False)
        for name, frame in frames.items():
            if name not in schemas.INPUTS:
                raise KeyError(f"unknown input {name!r}")
            inputs._frames[name] = frame
        return inputs

    @classmethod
    def from_tables(cls, spark: SparkSession, names: dict[str, str]) -> Inputs:
        """Inputs read from catalogue tables: ``names`` maps each input to its table's name."""
        frames = {}
        for name, table in names.items():
            declared = schemas.INPUTS[name]
            try:
                frame = spark.table(table)
            except Exception as exc:
                raise InputSchemaError(f"cannot read input table {table}: {exc}") from exc
            check_schema(frame.schema, declared, table)
            frames[name] = frame.select(*declared.names)
        return cls.from_frames(spark, **frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name, validate=self.validate)
        return self._frames[name]

    @property
    def unit_activations(self) -> DataFrame:
        return self.table("unit_activations")

    @property
    def routing_units(self) -> DataFrame:
        return self.table("routing_units")

    @property
    def vdn_routes(self) -> DataFrame:
        return self.table("vdn_routes")

    @property
    def model_scores(self) -> DataFrame:
        return self.table("model_scores")

    @property
    def agent_skills(self) -> DataFrame:
        return self.table("agent_skills")

    @property
    def call_evals(self) -> DataFrame:
        return self.table("call_evals")

    @property
    def agent_priorities(self) -> DataFrame:
        return self.table("agent_priorities")


def load_inputs(spark: SparkSession, base_dir: str, validate: bool = True) -> Inputs:
    """Declare the inputs under ``base_dir``; each is read on first use."""
    return Inputs(spark, base_dir, validate=validate)
