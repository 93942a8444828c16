"""Building blocks for request rules.

A request rule set is an ordered list of (reason, failing condition); the
verdict reason is the first failing one. Rules that only look at the
snapshot are plain column expressions. Rules of the form "nothing accepted
earlier for this key" are decided for all requests at once: the accepted
request of a key is its earliest candidate in (ts, request_id) order, found
with an aggregation (map-side combined, so a hot key costs one partial row
per task) joined back to the requests. Rules whose outcome depends on a
sequence of earlier acceptances run as folds (see :func:`fold_groups`).
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routebook.session import scratch_path


def first_failed(rules: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first rule whose failing condition is true, else NULL.

    A NULL condition counts as a failure (an unreadable value fails its rule).
    """
    out = None
    for reason, failing in rules:
        cond = F.coalesce(failing, F.lit(True))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out if out is not None else F.lit(None).cast("string")


def requester(staff: DataFrame) -> DataFrame:
    """Per user id: the user's role, active flag and rep profile (if any)."""
    return staff.select(F.col("id").alias("user_id"), F.col("role_code").alias("req_role"),
                        F.col("is_active").alias("req_user_active"), F.col("sales_id").alias("req_sales_id"),
                        F.col("rep_active").alias("req_rep_active"))


def with_requester(requests: DataFrame, staff: DataFrame) -> DataFrame:
    return requests.join(requester(staff), "user_id", "left")


def is_sales_role() -> Column:
    return F.coalesce(F.col("req_role") == "SALES", F.lit(False))


def order_key() -> Column:
    """The application order of requests: (ts, request_id)."""
    return F.struct(F.col("ts"), F.col("request_id"))


def first_wins(df: DataFrame, keys: Sequence[str], before: Column, after: Column | None,
               taken: Column | None, state_reason: str) -> DataFrame:
    """Decide a "first valid request per key wins" rule for every request.

    ``before``/``after`` are the first failing stateless reasons of the rules
    listed before and after the uniqueness rule (NULL when all pass);
    ``taken`` is true when the key is already used in the snapshot. Adds
    ``accepted`` and ``reason``.
    """
    after = after if after is not None else F.lit(None).cast("string")
    taken = F.coalesce(taken, F.lit(False)) if taken is not None else F.lit(False)
    marked = df.withColumn("_before", before).withColumn("_after", after).withColumn("_taken", taken)
    candidate = F.col("_before").isNull() & F.col("_after").isNull() & ~F.col("_taken")
    keys_present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    firsts = (marked.filter(candidate & keys_present)
              .groupBy(*keys).agg(F.min(order_key()).alias("_first")))
    joined = marked.join(firsts, list(keys), "left")
    me = order_key()
    accepted = candidate & F.coalesce(F.col("_first") == me, F.lit(False))
    earlier = F.coalesce(F.col("_first") < me, F.lit(False))
    reason = (F.when(accepted, F.lit(None).cast("string"))
              .when(F.col("_before").isNotNull(), F.col("_before"))
              .when(F.col("_taken") | earlier, F.lit(state_reason))
              .otherwise(F.col("_after")))
    return (joined.withColumn("accepted", accepted).withColumn("reason", reason)
            .drop("_before", "_after", "_taken", "_first"))


class _Peekable:
    """An iterator that can look at its next item without taking it."""

    _EMPTY = object()

    def __init__(self, items):
        self._items = iter(items)
        self._next = self._EMPTY

    def peek(self):
        if self._next is self._EMPTY:
            self._next = next(self._items, self._EMPTY)
        return self._next

    def take(self):
        item = self.peek()
        self._next = self._EMPTY
        return item

    def done(self) -> bool:
        return self.peek() is self._EMPTY


def _python_values(column: pa.Array) -> list:
    """The column's values as ``to_pylist`` gives them, but converted column by column instead of value by value.

    Lists of structs, such as document lines, gain most.
    """
    kind = column.type
    if pa.types.is_list(kind):
        elements = iter(_python_values(column.flatten()))
        return [None if size is None else list(islice(elements, size)) for size in column.value_lengths().to_pylist()]
    if pa.types.is_struct(kind) and not column.null_count:
        names = [field.name for field in kind]
        return [dict(zip(names, row)) for row in zip(*map(_python_values, column.flatten()))]
    whole = (pa.types.is_integer(kind) or pa.types.is_boolean(kind)) and not column.null_count
    if whole or pa.types.is_string(kind) or pa.types.is_decimal(kind) or kind == pa.timestamp("us"):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def fold_groups(events: DataFrame, keys: Sequence[str], order: Sequence[str],
                step: Callable[[Iterable], Iterable[tuple]], schema: str,
                flush_rows: int = 10000) -> DataFrame:
    """Run an ordered pass over each group of ``keys``.

    Groups are independent by construction (their keys share no state). The
    events are hash-partitioned on the group keys and sorted by (keys,
    order) inside each partition, then one Arrow stream per partition goes
    through ``mapInArrow``. ``step`` is a generator: it receives one group's
    rows lazily (named tuples of exact Python values, in order) and yields
    output rows as tuples in the column order of ``schema`` (a flat DDL). Rows flow straight from the
    Arrow batches into the step and results leave in chunks of
    ``flush_rows``, so memory holds the step's state, never a whole group,
    and many small groups cost no per-group Python call overhead.
    """
    keys, order = list(keys), list(order)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    # Spark drops a repartition by columns that the plan below is already partitioned by, and may then
    # read that plan's shuffles locally, which splits groups. It keeps one by an expression.
    arranged = events.repartition(F.xxhash64(*keys)).sortWithinPartitions(*keys, *order)
    columns = arranged.columns

    def run(batches):
        row_type = namedtuple("Event", columns)
        rows = _Peekable(row for batch in batches
                         for row in map(row_type, *map(_python_values, batch.columns)))
        out: list = []

        def batch():
            return pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(zip(*out), arrow_schema)], schema=arrow_schema)

        def key_of(row) -> tuple:
            return tuple(getattr(row, k) for k in keys)

        while not rows.done():
            key = key_of(rows.peek())

            def group():
                while not rows.done() and key_of(rows.peek()) == key:
                    yield rows.take()

            members = group()
            for result in step(members):
                out.append(result)
                if len(out) >= flush_rows:
                    yield batch()
                    out = []
            for _ in members:
                pass
        if out:
            yield batch()

    return arranged.mapInArrow(run, schema)


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it
    back, so plans that use it several times compute it once and a lost
    executor does not recompute its whole lineage.

    A checkpointed DataFrame keeps the size that Spark guessed for its plan, and
    a join's guess is the product of its sides. Over a chain of steps that number
    grows until planning takes longer than the work. Files have their real size."""
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def time_of_day_between(ts: Column, start: str, end: str) -> Column:
    """True when the wall-clock time of ``ts`` (to the second) lies in [start, end]."""
    hms = F.date_format(ts, "HH:mm:ss")
    return (hms >= F.lit(start)) & (hms <= F.lit(end))
