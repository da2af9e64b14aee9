"""The feature mapper: a ``pyspark.ml`` estimator declared as a list of chains."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import takewhile
from typing import TypeVar

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelftime.features.elementwise import ElementwiseStep
from shelftime.features.manifest import load_manifest, save_manifest
from shelftime.features.step import Block, Phase, Step, temp_column_name
from shelftime.features.vectors import Densify, MLStage
from shelftime.functions.sql_text import quote_identifier, without_codegen
from shelftime.operators.columns import require_columns
from shelftime.operators.matrices import FEATURES, with_feature_names
from shelftime.session import run_concurrently
from shelftime.storage import materialize

S = TypeVar("S", bound=Step)
StepLike = Step | Estimator | Transformer | Callable[[Column], Column]


def _as_step(step: StepLike) -> Step:
    if isinstance(step, Step):
        return step
    if isinstance(step, (Estimator, Transformer)):
        return MLStage(step)
    if callable(step):
        return ElementwiseStep(step)
    raise TypeError(f"{step!r} is neither a step, an ML stage nor a column function.")


@dataclass(eq=False)
class Chain:
    """A selection of input columns and the steps that transform them into features.

    Attributes:
        columns: One or more input column names.
        steps: ``Step`` objects, ``pyspark.ml`` stages, or column-to-column functions.
        alias: The output name for a single output column, or a name prefix for multiple columns.
    """

    columns: str | Sequence[str]
    steps: Sequence[StepLike] = ()
    alias: str | None = None

    def __post_init__(self):
        self.columns = (
            (self.columns,) if isinstance(self.columns, str) else tuple(self.columns)
        )
        self.steps = tuple(map(_as_step, self.steps))

    def fit(self, df: DataFrame, keys: Sequence[str]) -> "Chain":
        """Return a copy of the chain with each step fitted on the previous step's output."""
        block = self._selection(df, keys)
        fitted_steps = []
        for step in self.steps:
            if fitted_steps:
                block = fitted_steps[-1].apply(block)
            fitted_steps.append(step.fit(block))
        return replace(self, steps=fitted_steps)

    def apply(self, df: DataFrame, keys: Sequence[str]) -> Block:
        """Apply the fitted steps in order and return the output block."""
        block = self._selection(df, keys)
        for step in self.steps:
            block = step.apply(block)
        if self.alias is None:
            return block
        is_single = len(block.columns) == 1
        aliases = {
            name: self.alias if is_single else f"{self.alias}_{name}"
            for name in block.columns
        }
        return block.derive(
            {aliases[name]: column for name, column in block.columns.items()},
            slots={aliases[name]: slots for name, slots in block.slots.items()},
        )

    def phase(self) -> Phase:
        """Return the latest execution phase among the steps."""
        return max((step.phase for step in self.steps), default=Phase.ROW_BY_ROW)

    def _selection(self, df: DataFrame, keys: Sequence[str]) -> Block:
        return Block(
            df, keys, {name: F.expr(quote_identifier(name)) for name in self.columns}
        )


def _input_columns(chains: Sequence[Chain], keys: Sequence[str]) -> list[str]:
    return list(
        dict.fromkeys([*keys, *(name for chain in chains for name in chain.columns)])
    )


class FeatureMapper(Estimator):
    """Fit chains on a DataFrame. Chains read the original columns and are fitted concurrently.

    Args:
        chains: The features to build, in output order.
        keys: The columns that uniquely identify a row, plus any passthrough columns such as a
            label. All columns that are neither keys nor features are dropped.
    """

    def __init__(self, chains: Sequence[Chain], keys: Sequence[str] = ("id",)):
        super().__init__()
        self.chains = tuple(chains)
        self.keys = tuple(keys)

    def _fit(self, dataset: DataFrame) -> "FeatureMapperModel":
        require_columns(dataset.columns, _input_columns(self.chains, self.keys))
        fit_tasks = [partial(chain.fit, dataset, self.keys) for chain in self.chains]
        return FeatureMapperModel(
            run_concurrently(dataset.sparkSession, fit_tasks), self.keys
        )

    def fit_rows(self, dataset: DataFrame) -> "FittedRows":
        """Fit the mapper and return the model along with access to the training features.

        Text is cleaned, stemmed and tokenised only once. The tokens are materialised with the
        other input columns and reused for both fitting and transforming.
        """
        require_columns(dataset.columns, _input_columns(self.chains, self.keys))
        df, applied_steps, token_chains = dataset, {}, {}
        for chain in self.chains:
            stateless_steps = [
                *takewhile(lambda step: type(step).fit is Step.fit, chain.steps)
            ]
            remaining_steps = chain.steps[len(stateless_steps) :]
            if remaining_steps and (preprocessor := remaining_steps[0].preparation()):
                block = Chain(chain.columns, [*stateless_steps, preprocessor]).apply(
                    df, self.keys
                )
                token_columns = {
                    temp_column_name(): column for column in block.columns.values()
                }
                df, applied_steps[chain] = (
                    block.frame.withColumns(token_columns),
                    stateless_steps,
                )
                steps = [_RenameStep([*block.columns]), *remaining_steps]
                token_chains[chain] = Chain([*token_columns], steps, chain.alias)
        other_chains = [chain for chain in self.chains if chain not in token_chains]

        def fit_token_chains():
            input_cols = map(
                quote_identifier,
                _input_columns([*other_chains, *token_chains.values()], self.keys),
            )
            prepared_df = (
                materialize(df.select(*input_cols), "tokens")
                if token_chains
                else dataset
            )
            return prepared_df, FeatureMapper(token_chains.values(), self.keys).fit(
                prepared_df
            )

        fit_tasks = [
            fit_token_chains,
            partial(FeatureMapper(other_chains, self.keys).fit, dataset),
        ]
        (prepared_df, token_model), other_model = run_concurrently(
            dataset.sparkSession, fit_tasks
        )
        prepared_chains = dict(
            zip([*token_chains, *other_chains], token_model.chains + other_model.chains)
        )
        full_chains = prepared_chains | {
            c: replace(c, steps=[*applied_steps[c], *prepared_chains[c].steps[1:]])
            for c in token_chains
        }
        model, prepared_model = (
            FeatureMapperModel(
                [fitted_chains[chain] for chain in self.chains], self.keys
            )
            for fitted_chains in (full_chains, prepared_chains)
        )
        return FittedRows(model, prepared_model, prepared_df)


@dataclass(frozen=True)
class _RenameStep(Step):
    names: Sequence[str]

    def apply(self, block: Block) -> Block:
        return block.derive(dict(zip(self.names, block.columns.values())))


@dataclass(frozen=True, eq=False)
class FittedRows:
    """A fitted ``model`` that can be applied to new data, and the features of its training data."""

    model: "FeatureMapperModel"
    _shortcut: "FeatureMapperModel"
    _stored: DataFrame

    def where(self, condition: Column | str) -> "FittedRows":
        """Filter the training rows by a condition on the key columns, without refitting."""
        return replace(self, _stored=self._stored.where(condition))

    def blocks(self) -> DataFrame:
        """Return the equivalent of ``model.blocks`` for the training data."""
        return self._shortcut.blocks(self._stored)

    def assemble(self) -> DataFrame:
        """Return the equivalent of ``model.assemble`` for the training data."""
        return self._shortcut.assemble(self._stored)


class FeatureMapperModel(Model, MLWritable, MLReadable):
    """Fitted chains that produce one output row per input row, in one of three formats.

    ``transform`` returns one named column per feature, ``blocks`` keeps each vector in one column,
    and ``assemble`` combines all features into a single vector for model input.
    """

    def __init__(self, chains: Sequence[Chain], keys: Sequence[str]):
        super().__init__()
        self.chains = tuple(chains)
        self.keys = tuple(keys)

    def keyed_by(self, *keys: str) -> "FeatureMapperModel":
        """Return a model with the same fitted chains and different key columns."""
        return FeatureMapperModel(self.chains, keys)

    def input_columns(self) -> list[str]:
        """Return the names of the required input columns."""
        return _input_columns(self.chains, self.keys)

    def fitted(self, step_type: type[S]) -> dict[str, S]:
        """Return the fitted steps of the given type, keyed by their chain's first input column."""
        return {
            chain.columns[0]: step
            for chain in self.chains
            for step in chain.steps
            if isinstance(step, step_type)
        }

    def blocks(self, dataset: DataFrame) -> DataFrame:
        """Return the keys and each chain's output columns, without expanding vectors."""
        block = self._applied(dataset)
        return self._selected(block, list(block.columns))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        block = self._applied(dataset)
        if not block.slots:
            return self._selected(block, list(block.columns))
        temp_names = {name: temp_column_name() for name in block.columns}
        exprs = []
        for name, column in temp_names.items():
            slots = block.slots.get(name)
            exprs += (
                [column]
                if slots is None
                else [f"{column}[{i}]" for i in range(len(slots))]
            )
        dense_df = self._selected(Densify().apply(block), list(temp_names.values()))
        return dense_df.selectExpr(*self.keys, *exprs).toDF(
            *self.keys, *_feature_names(block)
        )

    def assemble(self, dataset: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Return the keys and a ``features`` vector that stores neither zeros nor missing values.

        Feature names are stored in the column metadata; see ``operators.matrices``. Outputs listed
        in ``extra_cols`` are also kept as columns, where missing values stay distinct from zeros.
        """
        block = self._applied(dataset)
        temp_names = {name: temp_column_name() for name in block.columns}
        df = self._selected(block, list(temp_names.values()))
        inputs = []
        first_scalar = next(
            (name for name in temp_names if name not in block.slots), None
        )
        for name, column in temp_names.items():
            if name not in block.slots:
                scalar_sql = f"coalesce(nanvl(double({column}), 0D), 0D)"
                # If whole-stage codegen fuses vector assembly with a preceding shuffle join,
                # the generated code is too large to compile.
                scalar_sql = (
                    without_codegen(scalar_sql) if name == first_scalar else scalar_sql
                )
                inputs.append(F.expr(f"{scalar_sql} AS {column}"))
            elif block.slots[name]:
                vector = F.col(column)
                if isinstance(df.schema[column].dataType, ArrayType):
                    vector = array_to_vector(vector)
                metadata = {"ml_attr": {"num_attrs": len(block.slots[name])}}
                inputs.append(vector.alias(column, metadata=metadata))
        passthrough = [
            *self.keys,
            *(F.col(temp_names[name]).alias(name) for name in extra_cols),
        ]
        df = df.select(*passthrough, *inputs)
        assembler = VectorAssembler(
            inputCols=df.columns[len(passthrough) :], outputCol=FEATURES
        )
        assembled_df = assembler.transform(df).select(
            *self.keys, *map(quote_identifier, extra_cols), FEATURES
        )
        return with_feature_names(assembled_df, _feature_names(block))

    def _applied(self, dataset: DataFrame) -> Block:
        require_columns(dataset.columns, self.input_columns())
        df, outputs = dataset, {}
        for chain in sorted(self.chains, key=Chain.phase):
            outputs[chain] = chain.apply(df, self.keys)
            df = outputs[chain].frame
        blocks = [outputs[chain] for chain in self.chains]
        name_counts = Counter(
            [*self.keys, *(name for block in blocks for name in block.columns)]
        )
        if duplicates := [name for name, count in name_counts.items() if count > 1]:
            raise ValueError(
                f"Several outputs are named {duplicates}; give their chains aliases."
            )
        return Block(
            df,
            self.keys,
            {
                name: column
                for block in blocks
                for name, column in block.columns.items()
            },
            {name: slots for block in blocks for name, slots in block.slots.items()},
        )

    def _selected(self, block: Block, names: Sequence[str]) -> DataFrame:
        return block.frame.select(*self.keys, *block.columns.values()).toDF(
            *self.keys, *names
        )

    def write(self) -> MLWriter:
        return _FeatureMapperModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _FeatureMapperModelReader()


def _feature_names(block: Block) -> list[str]:
    names = []
    for name in block.columns:
        slots = block.slots.get(name)
        names += [name] if slots is None else [f"{name}_{slot}" for slot in slots]
    return names


class _FeatureMapperModelWriter(MLWriter):
    def __init__(self, model: FeatureMapperModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._model, path, self.sparkSession)
        manifest = {"keys": self._model.keys, "chains": self._model.chains}
        save_manifest(self.sparkSession, path, manifest)


class _FeatureMapperModelReader(MLReader):
    def load(self, path: str) -> FeatureMapperModel:
        return FeatureMapperModel(**load_manifest(self.sparkSession, path))
