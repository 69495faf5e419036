"""Run pipeline stages sequentially, resuming an interrupted run after its last completed stage.

Each stage attempt writes to its own directory, and a small manifest records the successful one.
Partial output is therefore never read, and no data has to be moved or overwritten.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from floorstats.llm.corpus import freeing_shuffles, read_documents
from floorstats.sources.folder import Folder
from floorstats.sources.scratch import temporary_spools

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


@dataclass(frozen=True)
class StageResult:
    """Manifest of a completed stage: its input path, output path and output row count."""

    stage: str
    source: str
    path: str
    rows: int


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> list[StageResult]:
    """Run the stages on ``documents`` in ``data_dir``, skipping those completed in ``output_dir``.

    A stage's intermediate tables are deleted as soon as its output is written. Raises ValueError if
    a manifest records a different input path than the stage would now read. Changes to files within
    ``data_dir`` are not detected, so use a new ``output_dir`` to reprocess them.
    """
    folder, manifests = Folder(spark, output_dir), []
    for name, transform in stages:
        source = manifests[-1].path if manifests else data_dir.rstrip("/")
        file = f"{name}.json"
        if not folder.has(file):
            docs = (
                spark.read.parquet(source)
                if manifests
                else read_documents(spark, source)
            )
            path = f"{folder.path}/{name}-{uuid.uuid4().hex}"
            with temporary_spools():
                result = transform(spark, docs, data_dir)
                with freeing_shuffles(spark):
                    result.write.parquet(path)
            new_manifest = StageResult(
                name, source, path, spark.read.parquet(path).count()
            )
            folder.publish_text(file, json.dumps(asdict(new_manifest)))
        manifest = StageResult(**json.loads(folder.read_text(file)))
        if manifest.source != source:
            raise ValueError(
                f"{folder.path}/{file} was made from {manifest.source}, not {source}"
            )
        manifests.append(manifest)
    return manifests
