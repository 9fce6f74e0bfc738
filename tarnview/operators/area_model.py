"""Predict a label from a hierarchical code, such as a country from a postal code."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, substring

from tarnview.folders import Folder
from tarnview.lake.commits import ROWS
from tarnview.lake.journal import Journal
from tarnview.operators.skew import salted_join

AREA_LENGTH = 3


@dataclass(frozen=True)
class AreaModel:
    """A classifier that predicts the most frequent label for each area (code prefix).

    Attributes:
        areas: Lookup table with one ``_label`` per ``_area``.
        fallback: The most frequent label overall, used for null codes and unseen areas.
    """

    areas: DataFrame
    fallback: str | None
    area_length: int = AREA_LENGTH

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        code_col: str,
        label_col: str,
        area_length: int = AREA_LENGTH,
    ) -> AreaModel:
        """Fit the model on rows with a string label. Ties go to the first label in code point order."""
        labelled_df = training_df.select(
            _area(code_col, area_length), col(label_col).alias("_label")
        ).dropna(subset="_label")
        most_frequent = min_by("_label", struct(-col("count"), "_label")).alias(
            "_label"
        )
        areas_df = (
            labelled_df.dropna()
            .groupBy("_area", "_label")
            .count()
            .groupBy("_area")
            .agg(most_frequent)
        )
        return cls(
            areas_df,
            labelled_df.groupBy("_label").count().agg(most_frequent).first()[0],
            area_length,
        )

    @classmethod
    def load(cls, folder: Folder) -> AreaModel:
        """Load the latest model saved in ``folder``."""
        latest_entry = Journal(folder).latest()
        if latest_entry is None:
            raise FileNotFoundError(f"there is no model in {folder.path}")
        return cls(
            folder.spark.read.parquet((latest_entry.folder / ROWS).path),
            **latest_entry.record,
        )

    def save(self, folder: Folder) -> None:
        """Save the model as a new version in ``folder``."""
        journal = Journal(folder)
        with journal.draft() as draft:
            (draft / ROWS).write_rows(self.areas)
            latest_entry = journal.latest()
            settings = {"fallback": self.fallback, "area_length": self.area_length}
            if not journal.publish(
                draft, latest_entry.number + 1 if latest_entry else 1, settings
            ):
                raise FileExistsError(
                    f"another model was saved in {folder.path} at the same moment"
                )

    def predict(self, df: DataFrame, code_col: str, prediction_col: str) -> DataFrame:
        """Add the predicted label as ``prediction_col``."""
        joined_df = salted_join(
            df.select("*", _area(code_col, self.area_length)),
            self.areas,
            ["_area"],
            "left",
        )
        return joined_df.select(
            *df.columns, coalesce("_label", lit(self.fallback)).alias(prediction_col)
        )


def _area(code_col: str, prefix_length: int) -> Column:
    return substring(code_col, 1, prefix_length).alias("_area")
