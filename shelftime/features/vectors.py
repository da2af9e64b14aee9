"""Steps that wrap ``pyspark.ml`` stages and convert columns to vectors or dense arrays."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from shelftime.features.step import Block, Step, temp_column_name


@dataclass(frozen=True, eq=False)
class MLStage(Step):
    """Run a ``pyspark.ml`` stage that has ``inputCol`` or ``inputCols``, and ``outputCol``.

    Those parameters are set on a copy of the stage. ``Chain`` wraps ML stages automatically.
    """

    stage: Estimator | Transformer

    def fit(self, block: Block) -> "MLStage":
        if not isinstance(self.stage, Estimator):
            return self
        stage, df, _ = self._wired(block)
        return MLStage(stage.fit(df))

    def apply(self, block: Block) -> Block:
        stage, df, output_col = self._wired(block)
        return block.derive(
            {"_".join(block.columns): F.col(output_col)}, stage.transform(df)
        )

    def _wired(self, block: Block) -> tuple[Estimator | Transformer, DataFrame, str]:
        inputs = {temp_column_name(): column for column in block.columns.values()}
        params = {"outputCol": temp_column_name()}
        if len(inputs) == 1 and self.stage.hasParam("inputCol"):
            (params["inputCol"],) = inputs
        else:
            params["inputCols"] = list(inputs)
        stage = self.stage.copy(
            {self.stage.getParam(name): value for name, value in params.items()}
        )
        return stage, block.frame.withColumns(inputs), params["outputCol"]


@dataclass(frozen=True)
class ToVector(Step):
    """Combine columns into a vector (null becomes NaN) if numeric or boolean, else an array."""

    def apply(self, block: Block) -> Block:
        if all(
            isinstance(dtype, (NumericType, BooleanType))
            for dtype in block.types().values()
        ):
            return MLStage(VectorAssembler(handleInvalid="keep")).apply(block)
        return block.derive({"_".join(block.columns): F.array(*block.columns.values())})


@dataclass(frozen=True)
class Densify(Step):
    """Convert vector columns to dense arrays of doubles."""

    def apply(self, block: Block) -> Block:
        vector_cols = [
            name
            for name, dtype in block.types().items()
            if isinstance(dtype, VectorUDT)
        ]
        arrays = {name: vector_to_array(block.columns[name]) for name in vector_cols}
        return block.derive({**block.columns, **arrays}, slots=block.slots)
