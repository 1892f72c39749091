"""Train a quality classifier on a bounded sample of labelled documents and use it to score a full corpus."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.llm.byte_cnn import Network, TrainingConfig, fit, predict
from pulsemart.llm.frames import staged, with_struct_fields
from pulsemart.llm.texts import apply_text_udf, sanitize_text

SAMPLE_ROWS = 6_400
SAMPLE_BYTES = 32 << 20


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    training: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Network:
    """Train the network on the full texts of up to ``sample_rows`` labelled documents, at most ``sample_bytes`` in total.

    The sample is selected by a hash of the id, so it does not depend on partitioning. The id is the join key
    between labels and texts; the network's only input is the text bytes.

    Null ids and labels other than 0 and 1 are ignored, duplicate rows count once, and a document with both labels
    counts once per label. Null text is treated as empty. With no labelled texts, the network scores every text 0.5.
    """
    valid_labels = (
        labels.select(id_column, label_column)
        .toDF("id", "label")
        .filter("id IS NOT NULL AND label IN (0, 1)")
    )
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(sample_rows)
    )
    texts = documents.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "id")
        .filter(F.octet_length("text") <= sample_bytes)
        .distinct()
    )
    examples = examples.select(
        F.xxhash64("id", "label", "text"), F.octet_length("text"), "text", "label"
    )
    examples = staged(examples.toDF("order", "size", "text", "label"), "examples")

    sizes = examples.select("order", "size").orderBy("order").limit(sample_rows)
    within_budget = sizes.withColumn(
        "fits", F.sum("size").over(Window.orderBy("order")) <= sample_bytes
    ).filter("fits")
    sample = (
        examples.join(F.broadcast(within_budget), "order", "left_semi")
        .toArrow()
        .sort_by("order")
    )
    return fit(
        sample["text"].cast(pa.binary()).to_pylist(),
        sample["label"].to_numpy(),
        training,
    )


def score_quality(
    documents: DataFrame, network: Network, text_column: str = "text"
) -> DataFrame:
    """Add each full text's quality ``score`` (0 to 1) and ``predicted`` label (1 if score >= 0.5), without a shuffle.

    Null text is scored as empty. Rows are scored independently, so duplicates are preserved and empty input
    gives empty output. Other columns pass through, except that existing output columns are overwritten.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {"score": predict(network, texts.cast(pa.large_binary()).to_pylist())}

    scored = with_struct_fields(
        documents, apply_text_udf(text_column, score_batch, "score double")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
