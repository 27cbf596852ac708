"""A bundle of named boosted-tree models, loaded from a table or trained here, and their scoring expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, exp, lit, struct

from pricewright.models import trees
from pricewright.models.encoding import IdEffects
from pricewright.models.trees import Ensembles, Node, Tree
from pricewright.rules import LARGE_ORDER_UNITS, MODEL_INPUTS, PRODUCT_STAT_COLUMNS
from pricewright.sources.tables import StoredTable, create_small_dataframe

PREDICTION_COLUMNS = ("prob_success", "prob_large_order", "pred_regular_qty")

TREE_SCHEMA = (
    "tree_id bigint, model_name string, boost_round int, nodes array<struct<feature string, threshold double, "
    "categories array<string>, left_node int, right_node int, gain double, leaf_value double>>"
)

# Trees are serialised to every Spark task, so their count is capped. It does not grow with the ledger.
MAX_TREES = 20_000

_PREDICTION_SCHEMA = ", ".join(f"{name} double" for name in PREDICTION_COLUMNS)

_DICTIONARY = "dictionary"


def single_eval_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF marked nondeterministic, so the optimizer does not duplicate it in downstream filters."""
    return arrow_udf(func, return_type).asNondeterministic()


@dataclass(frozen=True)
class TreeModels:
    """Ensembles by model name. Pricing needs ``success``, ``large_order`` (log-odds) and ``quantity`` (ln(1 + units)).

    Trained models split on target-encoded ids rather than raw ids, and store the encodings in ``effects``.
    Call ``encode`` before using any scoring expression. ``large_order_units`` is the minimum size of a large order.
    """

    ensembles: Ensembles
    effects: IdEffects | None = None
    large_order_units: float = LARGE_ORDER_UNITS

    @classmethod
    def from_table(
        cls, trees_df: DataFrame, effects: IdEffects | None = None
    ) -> TreeModels:
        """Load models from a DataFrame matching ``TREE_SCHEMA``, with one tree per row in any order."""
        rows = trees_df.limit(MAX_TREES + 1).collect()
        if len(rows) > MAX_TREES:
            raise ValueError(f"The models have over {MAX_TREES} trees")
        ensembles: dict[str, list[Tree]] = {}
        for row in sorted(rows, key=lambda row: (row.boost_round, row.tree_id)):
            nodes = [Node(**node.asDict()) for node in row.nodes]
            ensembles.setdefault(row.model_name, []).append(
                Tree(row.boost_round, nodes)
            )
        return cls(ensembles, effects)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the trees as a DataFrame with the schema that ``from_table`` expects."""
        named_trees = [
            (name, tree)
            for name, ensemble in self.ensembles.items()
            for tree in ensemble
        ]
        rows = [
            (tree_id, name, tree.boost_round, [node._asdict() for node in tree.nodes])
            for tree_id, (name, tree) in enumerate(named_trees)
        ]
        return create_small_dataframe(spark, rows, TREE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically save the trees with their input order, large-order threshold and id dictionary."""
        metadata = {
            "inputs": lit(list(MODEL_INPUTS)),
            "large_order_units": lit(float(self.large_order_units)),
            "n_trees": lit(sum(map(len, self.ensembles.values()))),
            "has_dictionary": lit(self.effects is not None),
        }
        attachments = {_DICTIONARY: self.effects.dictionary()} if self.effects else {}
        StoredTable(spark, path).replace(
            self.to_table(spark).withColumns(metadata).coalesce(1),
            attachments=attachments,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModels:
        """Load the latest models saved at ``path``. Raises ``FileNotFoundError`` if any part is missing."""
        table = StoredTable(spark, path)
        trees_df = table.read()
        dictionary_df = table.attachment(_DICTIONARY)
        metadata = trees_df.drop("nodes").first()
        if (
            not metadata
            or metadata.n_trees != trees_df.count()
            or (metadata.has_dictionary and dictionary_df is None)
        ):
            raise FileNotFoundError(
                f"The models at {table.location.uri} are incomplete"
            )
        models = cls.from_table(
            trees_df, None if dictionary_df is None else IdEffects(dictionary_df)
        )
        return replace(models, large_order_units=metadata.large_order_units)

    def encode(self, df: DataFrame) -> DataFrame:
        """Join the id target encodings onto ``df``, if the models have any."""
        return self.effects.attach(df) if self.effects else df

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``PREDICTION_COLUMNS`` to a DataFrame containing the model inputs."""
        ensembles = self.ensembles

        def predict_batch(batch: pa.Array) -> pa.Array:
            return trees.to_struct(
                trees.predict_responses(ensembles, trees.read_inputs(batch))
            )

        predictions = single_eval_arrow_udf(predict_batch, _PREDICTION_SCHEMA)(
            self.inputs(*ensembles)
        )
        return (
            self.encode(df)
            .withColumn("_response", predictions)
            .select("*", "_response.*")
            .drop("_response")
        )

    def raw_score(self, model_name: str) -> Column:
        """Return a model's raw score: the sum of the leaf values predicted by its trees."""
        ensemble = self.ensembles.get(model_name, ())

        def score_batch(batch: pa.Array) -> pa.Array:
            return trees.to_column(trees.raw_score(ensemble, trees.read_inputs(batch)))

        return single_eval_arrow_udf(score_batch, "double")(self.inputs(model_name))

    def probability(self, model_name: str) -> Column:
        """Return a classifier's predicted probability of the positive class."""
        return 1 / (1 + exp(-self.raw_score(model_name)))

    def raw_score_by_round(
        self, model_name: str, boost_rounds: Sequence[int]
    ) -> Column:
        """Return an array of a model's raw scores after each of the given boosting rounds."""
        ensemble = self.ensembles[model_name]

        def score_batch(batch: pa.Array) -> pa.Array:
            return trees.to_column(
                trees.raw_score_by_round(
                    ensemble, boost_rounds, trees.read_inputs(batch)
                )
            )

        return single_eval_arrow_udf(score_batch, "array<double>")(
            self.inputs(model_name)
        )

    def inputs(self, *model_names: str) -> Column:
        """Return a struct of the price and the features that the given models split on."""
        return struct(*sorted(self._features(model_names) | {"price"}))

    def context(self) -> Column:
        """Return a struct of the price-independent columns for a customer-product pair."""
        return struct(
            *PRODUCT_STAT_COLUMNS,
            *sorted(self._features(self.ensembles) - {"price", "price_deviation"}),
        )

    def _features(self, model_names: Iterable[str]) -> set[str]:
        nodes = (
            node
            for name in model_names
            for tree in self.ensembles.get(name, ())
            for node in tree.nodes
        )
        return {node.feature for node in nodes if node.feature is not None}
