"""Predict a patent's CPC section from its title and abstract.

A multinomial naive Bayes model over hashed term counts: training is one
distributed aggregation of per-section term counts, and scoring is a map over
patents, so both scale with the data. Patents whose id ends in '0' are held
out from training for evaluation.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.plans.model import PatentData
from grantlens.schemas import SECTION_LABELS

SECTIONS = tuple(SECTION_LABELS)


def patent_text(patents: DataFrame) -> Column:
    """Title and abstract as one lower-case text (missing parts empty)."""
    return F.lower(F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("abstract", F.lit(""))))


def is_held_out(patent_id: Column) -> Column:
    return patent_id.endswith("0")


def labelled_patents(data: PatentData) -> DataFrame:
    """(patent_id, text, section) for patents whose primary section is
    a known letter."""
    sections = data.categories.where(F.col("section").isin(list(SECTIONS))).select("patent_id", "section")
    return data.patents.join(sections, "patent_id").select(
        "patent_id", patent_text(data.patents).alias("text"), "section"
    )


def section_pipeline(num_features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
            StopWordsRemover(inputCol="tokens", outputCol="terms"),
            HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=smoothing),
        ]
    )


def train_section_model(data: PatentData) -> PipelineModel:
    """Fit on labelled patents that are not held out; predictions are named by the
    sections that these hold, which may be fewer than all. The training rows are
    kept in executor storage while the stages fit (each stage makes a pass);
    lost blocks are recomputed from the plan."""
    training = labelled_patents(data).where(~is_held_out(F.col("patent_id"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        present = sorted(r.section for r in training.select("section").distinct().collect())  # nine at most
        position = F.array_position(F.array(*[F.lit(s) for s in present]), F.col("section")) - 1
        meta = {"ml_attr": {"type": "nominal", "name": "label", "vals": present}}
        labelled = training.withColumn("label", position.cast("double")).withMetadata("label", meta)
        fitted = section_pipeline().fit(labelled)
    finally:
        training.unpersist()
    names = IndexToString(inputCol="prediction", outputCol="predicted_section", labels=present)
    return PipelineModel([*fitted.stages, names])


def predict_section_from_text(data: PatentData, model: PipelineModel | None = None) -> DataFrame:
    """(patent_id, predicted_section) for every clean patent; never null."""
    model = model or train_section_model(data)
    patents = data.patents.select("patent_id", patent_text(data.patents).alias("text"))
    return model.transform(patents).select("patent_id", "predicted_section")


def held_out_accuracy(data: PatentData, predictions: DataFrame) -> DataFrame:
    """One row: held-out labelled patents and the share predicted correctly."""
    held = labelled_patents(data).where(is_held_out(F.col("patent_id"))).select("patent_id", "section")
    joined = held.join(predictions, "patent_id")
    return joined.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg((F.col("section") == F.col("predicted_section")).cast("double")).alias("accuracy"),
    )


def run_predict_section_from_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return predict_section_from_text(PatentData.read(spark, source_dir))
