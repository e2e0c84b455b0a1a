"""User Python code on executors: element functions, batch processors and custom combiners.

These are the only operators that run Python on the executors. Data crosses from the
JVM in Arrow batches, never one row at a time. This module (and the job modules that use
it) are shipped to executors by value, so executors need only pyarrow and pandas, not
this package. A user function defined in another module must be importable on the
executors, or that module registered with ``cloudpickle.register_pickle_by_value``.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


# --- element functions ------------------------------------------------------------------

def python_map(fn: Callable, return_type: DataType | str):
    """A vectorized UDF applying ``fn`` to each non-null value; null stays null.

    Spark sends Arrow batches to Python; ``fn`` itself sees one value at a time.
    """
    def apply(values: pd.Series) -> pd.Series:
        return values.map(fn, na_action="ignore")

    return F.pandas_udf(apply, return_type)


def map_python(df: DataFrame, fn: Callable, column: str, out: str, return_type: DataType | str) -> DataFrame:
    """Add ``out = fn(column)`` computed by user Python code."""
    return df.withColumn(out, python_map(fn, return_type)(F.col(column)))


def filter_python(df: DataFrame, predicate: Callable, column: str) -> DataFrame:
    """Keep rows whose value passes a user Python predicate; a null value is dropped."""
    def keep(values: pd.Series) -> pd.Series:
        return values.map(lambda v: bool(predicate(v)), na_action="ignore").fillna(False).astype(bool)

    return df.where(F.pandas_udf(keep, "boolean")(F.col(column)))


def flat_map_python(df: DataFrame, fn: Callable, column: str, out: str, element_type: DataType | str,
                    keep: list[str] | None = None) -> DataFrame:
    """One row per item that a user Python function or generator yields for each value.

    A null value or an empty result gives no row; ``keep`` columns are carried along.
    """
    array_type = f"array<{element_type}>" if isinstance(element_type, str) else ArrayType(element_type)

    def items(values: pd.Series) -> pd.Series:
        return values.map(lambda v: list(fn(v)), na_action="ignore")

    listed = F.pandas_udf(items, array_type)(F.col(column))
    return df.select(*(keep or []), F.explode(listed).alias(out))


def process_elements(df: DataFrame, make_element: Callable[[], Callable], columns: list[str], schema: StructType | str) -> DataFrame:
    """Every row of ``df`` joined with the rows that a user object yields for it.

    The object is made once per task and called with the values of ``columns``; it yields tuples of
    ``schema`` and may keep what it needs between the parts of one element. An element without rows is dropped.
    """
    class Table:
        def __init__(self) -> None:
            self.element = make_element()

        def eval(self, *values):
            yield from self.element(*values)

    return df.lateralJoin(F.udtf(Table, returnType=schema)(*[F.col(c).outer() for c in columns]))


# --- batch processors -----------------------------------------------------------------

class BatchProcessor:
    """Processing around a reusable resource, called by ``process_batches``.

    ``setup`` runs once per task before the first batch and ``teardown`` once after the
    last, also when a batch fails. ``start_batch`` and ``finish_batch`` bracket every
    non-empty Arrow batch; ``finish_batch`` may return extra rows (a list of dicts).
    Hooks may run again when Spark retries a task.
    """

    def setup(self) -> None:
        pass

    def start_batch(self) -> None:
        pass

    def process_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch | pa.Table:
        raise NotImplementedError

    def finish_batch(self) -> list[dict]:
        return []

    def teardown(self) -> None:
        pass


def process_batches(df: DataFrame, make_processor: Callable[[], BatchProcessor], schema: StructType | str) -> DataFrame:
    """Run a ``BatchProcessor`` over every partition in Arrow batches.

    Output rows of ``process_batch`` come first for each batch, then the rows returned
    by ``finish_batch``. An empty partition runs no batch hooks and yields nothing.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = make_processor()
        processor.setup()
        try:
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                processor.start_batch()
                out = processor.process_batch(batch)
                table = out if isinstance(out, pa.Table) else pa.Table.from_batches([out])
                if table.schema != arrow_schema:
                    table = table.cast(arrow_schema)
                yield from table.to_batches()
                extra = processor.finish_batch()
                if extra:
                    yield pa.RecordBatch.from_pylist(list(extra), schema=arrow_schema)
        finally:
            processor.teardown()

    return df.mapInArrow(run, schema)


# --- custom combiners -----------------------------------------------------------------

class CombineFn:
    """A user-defined mergeable aggregate: create, add, merge and extract.

    ``add_inputs`` receives a list of values of one key at a time. Accumulators must be
    picklable; ``merge_accumulators`` must be associative and commutative, so the result
    does not depend on how rows were split between tasks.
    """

    def create_accumulator(self):
        raise NotImplementedError

    def add_inputs(self, accumulator, values: list):
        raise NotImplementedError

    def merge_accumulators(self, accumulators: Iterable):
        raise NotImplementedError

    def extract_output(self, accumulator) -> dict:
        raise NotImplementedError


def combine_custom(df: DataFrame, key: str, value: str, fn: CombineFn, schema: StructType | str,
                   max_keys: int = 100_000, groups: int = 64) -> DataFrame:
    """Run a ``CombineFn`` per key with partial accumulators.

    Each task folds its rows into one accumulator per key (a map-side combine); only the
    pickled accumulators are shuffled. A task holding more than ``max_keys`` keys hands its
    accumulators on early, so its memory stays bounded. Accumulators are then merged in two
    levels: first per key and task group (the task number modulo ``groups``), then per key, so
    a key present in every task never brings all their accumulators to one place at once.
    ``schema`` is the output schema and starts with ``key``.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    key_type = df.schema[key].dataType.simpleString()
    partial_schema = StructType.fromDDL(f"key {key_type}, part int, acc binary")
    partial_arrow = to_arrow_schema(partial_schema)
    merged_schema = StructType.fromDDL(f"key {key_type}, acc binary")
    merged_arrow = to_arrow_schema(merged_schema)
    inputs = df.select(F.col(key), F.col(value))

    def emit(accs: dict, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "key": list(accs.keys()),
            "part": [part] * len(accs),
            "acc": [pickle.dumps(a, protocol=pickle.HIGHEST_PROTOCOL) for a in accs.values()],
        }, schema=partial_arrow)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() % groups
        accs: dict = {}
        for batch in batches:
            grouped: dict = {}
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grouped.setdefault(k, []).append(v)
            for k, vs in grouped.items():
                acc = accs[k] if k in accs else fn.create_accumulator()
                accs[k] = fn.add_inputs(acc, vs)
            if len(accs) >= max_keys:
                # bounded memory: hand the partial accumulators on and start afresh
                yield emit(accs, part)
                accs = {}
        if accs:
            yield emit(accs, part)

    def merged(table: pa.Table):
        return fn.merge_accumulators(pickle.loads(b) for b in table.column("acc").to_pylist())

    def merge_group(table: pa.Table) -> pa.Table:
        acc = pickle.dumps(merged(table), protocol=pickle.HIGHEST_PROTOCOL)
        return pa.Table.from_pydict({"key": [table.column("key")[0].as_py()], "acc": [acc]}, schema=merged_arrow)

    def merge_key(table: pa.Table) -> pa.Table:
        row = dict(fn.extract_output(merged(table)))
        row[key] = table.column("key")[0].as_py()
        return pa.Table.from_pylist([row], schema=to_arrow_schema(schema))

    partials = inputs.mapInArrow(partial, partial_schema)
    if groups > 1:
        partials = partials.groupBy("key", "part").applyInArrow(merge_group, merged_schema)
    else:
        partials = partials.drop("part")
    return partials.groupBy("key").applyInArrow(merge_key, schema)
