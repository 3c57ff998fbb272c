"""Arrow UDFs that apply the rules of chess.

They are scalar UDFs rather than `mapInArrow` steps, so Spark sends only their arguments to Python
and can still apply column pruning.

The replay UDFs take a start position and an array of move tokens. They return one element per board,
from the start position up to the first token that does not match exactly one legal move.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructType,
)

from plyworks.kernels import boards


def _nondeterministic_udf(
    kernel: Callable, return_type: DataType
) -> Callable[..., Column]:
    """Wrap a kernel as an Arrow UDF that is marked nondeterministic.

    The kernels are deterministic, but only this flag stops Spark from duplicating a call into a filter.
    The UDF is recreated on each call, because a UDF instance stays bound to its first session.
    """
    return lambda *columns: F.arrow_udf(kernel, return_type).asNondeterministic()(
        *columns
    )


def _position_array_type(field_name: str, sql_type: DataType) -> ArrayType:
    return ArrayType(
        StructType().add("position", StringType()).add(field_name, sql_type)
    )


replay_positions = _nondeterministic_udf(
    boards.with_chunked_output(boards.replay_positions), ArrayType(StringType())
)
replay_with_clocks = _nondeterministic_udf(
    boards.with_chunked_output(boards.replay_with_clocks),
    _position_array_type("quiet", LongType()),
)
replay_with_drops = _nondeterministic_udf(
    boards.with_chunked_output(boards.replay_with_drops),
    _position_array_type("check", BooleanType()),
)
next_positions = _nondeterministic_udf(boards.next_positions, ArrayType(StringType()))
ending = _nondeterministic_udf(boards.endings, StringType())
