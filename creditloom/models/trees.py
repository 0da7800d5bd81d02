"""Scoring and explanation for boosted tree ensembles, stored as a table with one row per tree.

Scoring is a narrow transformation over Arrow batches. Expressed as nested SQL conditions, a thousand
splits exceed the JVM's compilation limits and run slower than vectorized NumPy.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.errors import DataCheckError, ModelNotFoundError, TooLargeError
from creditloom.functions.numeric import sigmoid
from creditloom.functions.sqltext import literal, literal_at_index, quote
from creditloom.models import tree_walk
from creditloom.models.tree_walk import (
    Explainer,
    Node,
    FeatureBatch,
    Tree,
    matrix_columns_to_lists,
    predict_leaf_values,
    log_odds,
)
from creditloom.names import KEY, LABEL, PROBABILITY
from creditloom.operators import score_tallies
from creditloom.operators.attribution import Explanation
from creditloom.operators.columns import aggregate, text_columns
from creditloom.operators.ranking import roc_auc
from creditloom.runtime import create_local_dataframe
from creditloom.sources import files
from creditloom.sources.schemas import SCHEMAS
from creditloom.sources.tables import read_table, spread, write_table

# Pickle the module by value in task closures, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tree_walk)

# Limits model size, because every task holds the whole model in memory.
MAX_MODEL_NODES = 1_000_000
# Number of Arrow batches to buffer and aggregate together.
_BATCHES_PER_AGGREGATION = 8


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble that predicts the log-odds of default as the sum of a row's leaf values.

    At a split, a numeric value goes left if it is at most the threshold, and a string if it is one of the
    categories. Missing values and absent columns follow ``missing_left``. All other values go right.
    """

    name: str
    trees: list[Tree]

    @classmethod
    def from_table(cls, table: DataFrame, name: str) -> TreeEnsemble:
        """Load the named model from a table of trees, after checking that it is within ``MAX_MODEL_NODES``."""
        model_df = table.where(f"model_name = {literal(name)}")
        n_nodes = model_df.selectExpr("sum(size(nodes))").first()[0]
        if not n_nodes:
            raise ModelNotFoundError(f"There is no saved model named {name!r}.")
        if n_nodes > MAX_MODEL_NODES:
            raise TooLargeError(
                f"Model {name!r} has {n_nodes} nodes; at most {MAX_MODEL_NODES} can be applied."
            )
        rows = sorted(
            model_df.select("round_no", "nodes").collect(), key=lambda row: row.round_no
        )
        if [row.round_no for row in rows] != list(range(1, len(rows) + 1)):
            raise DataCheckError(
                f"The trees of model {name!r} are not numbered from 1 without gaps or repeats."
            )
        return cls(
            name, [[Node(**node.asDict()) for node in row.nodes] for row in rows]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame with the schema that ``from_table`` expects."""
        rows = (
            (round_no, self.name, round_no, [node._asdict() for node in tree])
            for round_no, tree in enumerate(self.trees, 1)
        )
        return create_local_dataframe(spark, rows, SCHEMAS["model_trees"])

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to the ``trees`` table under ``model_dir``."""
        write_table(self.to_table(spark), f"{model_dir}/trees")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TreeEnsemble:
        """Load the trees from a model directory written by any training job."""
        if not files.exists(spark, f"{model_dir}/trees"):
            raise ModelNotFoundError(f"There are no saved trees in {model_dir}.")
        table = read_table(spark, f"{model_dir}/trees", schema=SCHEMAS["model_trees"])
        return cls.from_table(table, table.selectExpr("min(model_name)").first()[0])

    @cached_property
    def features(self) -> list[str]:
        """The features that the model splits on, sorted by name."""
        return sorted(
            {
                node.feature
                for tree in self.trees
                for node in tree
                if node.feature is not None
            }
        )

    def features_in(self, df: DataFrame) -> list[str]:
        """Return the model features that are present in ``df``."""
        return [name for name in df.columns if name in self.features]

    @property
    def base_value(self) -> float:
        """The mean log-odds over the training rows."""
        return sum(
            sum(node.cover * (node.leaf_value or 0.0) for node in tree) / tree[0].cover
            for tree in self.trees
        )

    def cut(self, n_trees: int) -> TreeEnsemble:
        """Return the model truncated to its first ``n_trees`` trees."""
        return replace(self, trees=self.trees[:n_trees])

    def shifted(self, offset: float) -> TreeEnsemble:
        """Return a model with all log-odds shifted by adding ``offset`` to the first tree's leaf values."""
        first_tree = [
            node if node.feature else node._replace(leaf_value=node.leaf_value + offset)
            for node in self.trees[0]
        ]
        return replace(self, trees=[first_tree, *self.trees[1:]])

    def given(self, constants: Mapping[str, float | str | None]) -> TreeEnsemble:
        """Return a model with splits on the constant features pruned. Rows with those values score the same.

        The result is for scoring only: its cover counts are no longer consistent, so attributions are invalid.
        """
        constant_batch = FeatureBatch(
            1,
            {
                name: pa.array([value])
                for name, value in constants.items()
                if value is not None
            },
        )

        def prune_subtree(tree: Tree, node: Node, node_no: int) -> list[Node]:
            while node.feature in constants:
                node = tree[
                    node.left_no if constant_batch.go_left(node)[0] else node.right_no
                ]
            if node.feature is None:
                return [node._replace(node_no=node_no)]
            left = prune_subtree(tree, tree[node.left_no], node_no + 1)
            right = prune_subtree(tree, tree[node.right_no], node_no + 1 + len(left))
            return [
                node._replace(
                    node_no=node_no, left_no=left[0].node_no, right_no=right[0].node_no
                ),
                *left,
                *right,
            ]

        return replace(
            self, trees=[prune_subtree(tree, tree[0], 0) for tree in self.trees]
        )

    def score(self, df: DataFrame, keep: Sequence[str] = (KEY,)) -> DataFrame:
        """Return the ``keep`` columns with each row's ``log_odds`` and ``probability`` of default."""
        trees = self.trees
        scored_df = self._map_rows(
            df,
            keep,
            lambda feature_batch: [log_odds(trees, feature_batch)],
            "log_odds DOUBLE",
        )
        return scored_df.selectExpr("*", f"{sigmoid('log_odds')} AS {PROBABILITY}")

    def score_by_round(
        self,
        df: DataFrame,
        keep: Sequence[str] = (KEY,),
        rounds: Sequence[int] | None = None,
    ) -> DataFrame:
        """Compute each row's ``log_odds`` per boosting ``round_no`` in a single pass. Defaults to all rounds."""
        trees, rounds = self.trees, (
            range(1, len(self.trees) + 1) if rounds is None else rounds
        )

        def compute_staged_log_odds(feature_batch: FeatureBatch) -> list[pa.Array]:
            cumulative_log_odds = np.cumsum(
                [
                    predict_leaf_values(tree, feature_batch)
                    for tree in trees[: max(rounds)]
                ],
                axis=0,
            )
            return [matrix_columns_to_lists(cumulative_log_odds[np.array(rounds) - 1])]

        staged_df = self._map_rows(
            spread(df), keep, compute_staged_log_odds, "sums ARRAY<DOUBLE>"
        )
        exploded_df = staged_df.selectExpr(
            *map(quote, keep), "posexplode(sums) AS (position, log_odds)"
        )
        return exploded_df.selectExpr(
            *map(quote, keep),
            f"{literal_at_index(rounds, 'INT', 'position')} AS round_no",
            "log_odds",
        )

    def auc_by_round(
        self, labelled_df: DataFrame, rounds: Sequence[int] | None = None
    ) -> DataFrame:
        """Compute the exact ROC-AUC per boosting ``round_no``. Defaults to all rounds."""
        staged_df = self.score_by_round(labelled_df, [LABEL], rounds)
        return roc_auc(staged_df, ["round_no"], score="log_odds").select(
            "round_no", "auc"
        )

    def tally_by_round(
        self,
        labelled_df: DataFrame,
        rounds: Sequence[int],
        bin_width: float | None,
        slice_width: float,
    ) -> DataFrame:
        """Compute log-odds ``score_tallies`` for each given ``round_no``, without exploding rows by round."""
        trees = self.trees[: max(rounds)]
        selected_rounds = set(rounds)
        compute_score_counts = score_tallies.tallies
        input_df, read_features = self._task_input(spread(labelled_df), [LABEL])
        schema = StructType.fromDDL(
            f"round_no INT, {score_tallies.PACKED_COUNTS_SCHEMA}"
        )
        arrow_schema = to_arrow_schema(schema)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            labelled_batches = (
                (np.array(batch.column(0)), read_features(batch)) for batch in batches
            )
            for chunk in batched(labelled_batches, _BATCHES_PER_AGGREGATION):
                labels, cumulative_log_odds = (
                    np.concatenate([labels for labels, _ in chunk]),
                    0.0,
                )
                for round_no, tree in enumerate(trees, 1):
                    cumulative_log_odds += np.concatenate(
                        [
                            predict_leaf_values(tree, feature_batch)
                            for _, feature_batch in chunk
                        ]
                    )
                    if round_no in selected_rounds:
                        records = [
                            {"round_no": round_no, **counts}
                            for counts in compute_score_counts(
                                cumulative_log_odds, labels, bin_width, slice_width
                            )
                        ]
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)

        return input_df.mapInArrow(aggregate_partition, schema)

    def explainer(self, features: Collection[str]) -> Explainer:
        """Build an explainer that restricts ``explain`` to these features, without changing their attributions."""
        return Explainer(
            self.trees, [name for name in self.features if name in features]
        )

    def explain(
        self,
        df: DataFrame,
        keep: Sequence[str] = (KEY,),
        explainer: Explainer | None = None,
    ) -> Explanation:
        """Score each row and compute exact log-odds SHAP values for all features, or only those of ``explainer``."""
        explainer = explainer or Explainer(self.trees, self.features)

        def explain_batch(feature_batch: FeatureBatch) -> list[pa.Array]:
            return [
                log_odds(explainer.trees, feature_batch),
                matrix_columns_to_lists(explainer.attributions(feature_batch)),
            ]

        attributions_df = self._map_rows(
            spread(df),
            keep,
            explain_batch,
            "log_odds DOUBLE, attributions ARRAY<DOUBLE>",
        )
        scored_df = attributions_df.selectExpr(
            "*", f"{sigmoid('log_odds')} AS {PROBABILITY}"
        )
        return Explanation(scored_df, list(explainer.places), self.base_value)

    def interactions(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Compute the ``mean_abs_interaction`` of each given ``feature`` with every model feature (``partner``)."""
        explainer = Explainer(self.trees, self.features)

        def compute_interactions(feature_batch: FeatureBatch) -> list[pa.Array]:
            return [
                matrix_columns_to_lists(
                    np.concatenate(
                        [
                            explainer.interactions(feature_batch, name)
                            for name in features
                        ]
                    )
                )
            ]

        exploded_df = self._map_rows(
            spread(df), [], compute_interactions, "pairs ARRAY<DOUBLE>"
        ).selectExpr("posexplode(pairs)")
        pairs = [
            (feature, partner) for feature in features for partner in self.features
        ]
        return aggregate(
            exploded_df, ["pos"], "avg(abs(col)) AS mean_abs_interaction"
        ).selectExpr(
            f"{literal_at_index((feature for feature, _ in pairs), 'STRING', 'pos')} AS feature",
            f"{literal_at_index((partner for _, partner in pairs), 'STRING', 'pos')} AS partner",
            "mean_abs_interaction",
        )

    def _task_input(
        self, df: DataFrame, keep: Sequence[str]
    ) -> tuple[DataFrame, Callable[[pa.RecordBatch], FeatureBatch]]:
        """Return a projection of the ``keep`` and feature columns, and a function to read features from its batches."""
        features = self.features_in(df)
        string_columns = set(text_columns(df))
        n_keep_columns = len(keep)
        feature_exprs = (
            quote(name) if name in string_columns else f"double({quote(name)})"
            for name in features
        )

        def read_features(batch: pa.RecordBatch) -> FeatureBatch:
            return FeatureBatch(
                batch.num_rows,
                dict(zip(features, batch.columns[n_keep_columns:-1], strict=True)),
            )

        # The constant column preserves the row count even if `keep` is empty and no features are present.
        input_df = df.selectExpr(
            *map(quote, keep),
            *(f"{expr} AS _f{i}" for i, expr in enumerate(feature_exprs)),
            "true",
        )
        return input_df, read_features

    def _map_rows(
        self,
        df: DataFrame,
        keep: Sequence[str],
        compute_columns: Callable[[FeatureBatch], list],
        result_ddl: str,
    ) -> DataFrame:
        """Append the computed columns to the ``keep`` columns, sending only the required inputs to the workers."""
        input_df, read_features = self._task_input(df, keep)
        schema = StructType(
            [*(df.schema[name] for name in keep), *StructType.fromDDL(result_ddl)]
        )
        column_names = schema.names
        n_keep_columns = len(keep)

        def append_columns(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns[:n_keep_columns],
                        *compute_columns(read_features(batch)),
                    ],
                    column_names,
                )

        return input_df.mapInArrow(append_columns, schema)
