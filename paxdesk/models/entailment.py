"""Zero-shot routing with a pretrained entailment model.

The model is any natural language inference classifier exported to a folder with ``model.onnx``, ``tokenizer.json`` and
``config.json``, or to a Parquet table with a column for each of these files. Spark ships the files to the executors,
and each Python worker loads them once. Only tokenisation and inference run in Python; the rest uses native Spark SQL.
"""

import json
import logging
import tempfile
import zipfile
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.functions.routing import best_department
from paxdesk.lexicon import AIRLINE_LEXICON, Lexicon
from paxdesk.operators.shaping import compute_once, update_where
from paxdesk.operators.skew import join_lookup
from paxdesk.sources import files
from paxdesk.sources.shipping import ship_package
from paxdesk.sources.workspace import materialize, scratch_folder

ENTAILMENT_ENGINE = "entailment"

# Hypothesis template, formatted with each department name.
HYPOTHESIS = "This airline passenger complaint is related to {}."

# Texts longer than the model's input are split into overlapping windows, and the highest-scoring window is used.
WINDOW_TOKENS = 256
WINDOW_OVERLAP = 32

WINDOWS_PER_BATCH = 96

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EntailmentRouter:
    """Routes a text to the department with the highest entailment score."""

    shipped_name: str
    lexicon: Lexicon = AIRLINE_LEXICON

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str | None, lexicon: Lexicon = AIRLINE_LEXICON
    ):
        """Load a router from a model folder or ``.parquet`` table. Return None if no model exists."""
        if not folder or not files.exists(spark, folder):
            return None
        if folder.endswith(".parquet") and not (
            folder := _extract_latest_model(spark, folder)
        ):
            return None
        model_uri = files.qualify_path(spark, folder)
        ship_package(spark)
        if model_uri.startswith("file:"):
            # On a cluster, Spark can only distribute a local folder to the executors as an archive.
            spark.sparkContext.addArchive(
                model_uri := _zip_folder(spark, Path(model_uri.removeprefix("file:")))
            )
        else:
            spark.sparkContext.addFile(model_uri, recursive=True)
        return cls(model_uri.rsplit("/", 1)[-1], lexicon)

    def reroute(self, routed_df: DataFrame, text_col: str) -> DataFrame:
        """Triage scorer: route rows with the model, falling back to the anchor-word routing where inference fails."""
        probabilities = F.col("_chances")
        updates = {
            "department": best_department(probabilities, self.lexicon),
            "department_confidence": F.round(F.array_max(probabilities), 4),
            "department_scores": probabilities,
            "routing_engine": F.lit(ENTAILMENT_ENGINE),
        }
        keyed_df = routed_df.withColumn("_digest", F.sha2(text_col, 256))
        probabilities_df = materialize(
            _chances(
                self.window_logits(routed_df, text_col), len(self.lexicon.departments)
            )
        )
        scored_df = join_lookup(keyed_df, probabilities_df, ["_digest"], "left", [])
        return update_where(scored_df, F.isnotnull(probabilities), updates).drop(
            "_digest", "_chances"
        )

    def window_logits(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return a ``logit`` per distinct text (``_digest``), ``window`` and ``department``; null if inference fails.

        Window and department indices are zero-based. Texts that cannot be tokenised produce no rows.
        """
        model_name = self.shipped_name
        hypotheses = [HYPOTHESIS.format(name) for name in self.lexicon.departments]

        @F.pandas_udf("array<int>")
        def tokenise(texts: pd.Series) -> pd.Series:
            model = _load_model(SparkFiles.get(model_name))
            return pd.Series(
                [model.tokens(text) if model else None for text in texts], dtype=object
            )

        @F.pandas_udf("double")
        def forward(windows: pd.Series, departments: pd.Series) -> pd.Series:
            model = _load_model(SparkFiles.get(model_name))
            pairs = [
                (window, hypotheses[department])
                for window, department in zip(windows, departments)
            ]
            return pd.Series(
                model.logits(pairs) if model else np.full(len(pairs), np.nan)
            )

        texts_df = df.select(F.col(text_col).alias("text")).dropna().distinct()
        tokenised_df = compute_once(texts_df, "tokens", tokenise("text")).where(
            F.isnotnull("tokens")
        )
        digest = F.sha2("text", 256).alias("_digest")
        exploded_windows = F.posexplode(_sliding_windows(F.col("tokens")))
        # The shuffle spreads a long text's windows across partitions and leaves each task with a single Python worker.
        windows_df = tokenised_df.select(
            digest, exploded_windows.alias("window", "ids")
        ).hint("rebalance")
        pairs_df = windows_df.withColumn(
            "department", F.explode(F.sequence(F.lit(0), F.lit(len(hypotheses) - 1)))
        )
        return pairs_df.select(
            "_digest",
            "window",
            "department",
            forward("ids", "department").alias("logit"),
        )


def _sliding_windows(tokens: Column) -> Column:
    """Split ``tokens`` into overlapping windows. An empty array yields a single empty window."""
    last_start = F.greatest(F.size(tokens) - WINDOW_OVERLAP, F.lit(1))
    starts = F.sequence(F.lit(1), last_start, F.lit(WINDOW_TOKENS - WINDOW_OVERLAP))
    return F.transform(starts, lambda start: F.slice(tokens, start, WINDOW_TOKENS))


def _chances(logits_df: DataFrame, num_departments: int) -> DataFrame:
    """Compute the softmax of the departments' maximum logits per ``_digest``, dropping texts where inference failed."""
    max_logits = F.array(
        *(
            F.max(F.when(F.col("department") == i, F.col("logit")))
            for i in range(num_departments)
        )
    )
    texts_df = logits_df.groupBy("_digest").agg(
        max_logits.alias("best"), F.every(F.isnotnull("logit")).alias("whole")
    )
    valid_df = texts_df.where(
        F.col("whole") & F.forall("best", lambda logit: F.abs(logit) < np.inf)
    )
    exp_df = valid_df.withColumn(
        "odds", F.transform("best", lambda logit: F.exp(logit - F.array_max("best")))
    )
    total = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    return exp_df.select(
        "_digest", F.transform("odds", lambda x: x / total).alias("_chances")
    )


def _extract_latest_model(spark: SparkSession, table_path: str) -> str | None:
    """Extract the model with the highest ``model_id`` to a new folder. Return its path, or None for an empty table."""
    for model in spark.read.parquet(table_path).orderBy(F.desc("model_id")).take(1):
        folder = scratch_folder(spark)
        files.write_bytes(spark, f"{folder}/model.onnx", model.model_onnx)
        files.write_text(spark, f"{folder}/tokenizer.json", model.tokenizer_json)
        files.write_text(spark, f"{folder}/config.json", model.config_json)
        return folder
    return None


def _zip_folder(spark: SparkSession, folder: Path) -> str:
    """Zip ``folder`` into a uniquely named local archive, kept until the application exits, and return its URI."""
    temp_dir = files.create_temp_folder(
        spark, f"file:{tempfile.gettempdir()}", "paxdesk"
    ).removeprefix("file:")
    path = Path(temp_dir, f"{Path(temp_dir).name}.zip")
    with zipfile.ZipFile(path, "w", strict_timestamps=False) as archive:
        for member in sorted(folder.rglob("*")):
            archive.write(member, member.relative_to(folder))
    return path.as_uri()


class _OnnxModel:
    def __init__(self, folder: Path):
        import onnxruntime
        from tokenizers import Tokenizer

        config = json.loads((folder / "config.json").read_text(encoding="utf-8"))
        self.entailment = next(
            i
            for label, i in config["label2id"].items()
            if label.lower().startswith("entail")
        )
        self.padding_id = config.get("pad_token_id") or 0
        self.tokenizer = Tokenizer.from_file(str(folder / "tokenizer.json"))
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.samples = {}
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(
            folder / "model.onnx", options, ["CPUExecutionProvider"]
        )

    def tokens(self, text: str) -> list[int] | None:
        try:
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        except Exception:
            logger.warning("The entailment model cannot tokenise a text", exc_info=True)
            return None

    def logits(self, pairs: Sequence[tuple[np.ndarray, str]]) -> np.ndarray:
        """Return each (window, hypothesis) pair's entailment logit, or NaN on failure. Pairs are batched by length."""
        logits = np.empty(len(pairs))
        length_order = np.argsort([len(window) for window, _ in pairs], kind="stable")
        for start in range(0, len(pairs), WINDOWS_PER_BATCH):
            batch_indices = length_order[start : start + WINDOWS_PER_BATCH]
            logits[batch_indices] = self._attempt([pairs[i] for i in batch_indices])
        return logits

    def _attempt(self, pairs: Sequence[tuple[np.ndarray, str]]) -> Sequence[float]:
        try:
            return self._entailment_logits([self._encoded(*pair) for pair in pairs])
        except Exception:
            if len(pairs) > 1:
                return [self._attempt([pair])[0] for pair in pairs]
            logger.warning("The entailment model failed on a text", exc_info=True)
            return [np.nan]

    def _encoded(
        self, window: np.ndarray, hypothesis: str
    ) -> tuple[list[int], list[int]]:
        """Build a pair's token IDs and type IDs by substituting ``window`` for the premise in a cached template."""
        if hypothesis not in self.samples:
            template = self.tokenizer.encode(hypothesis, hypothesis)
            premise_indices = [
                i
                for i, sequence_id in enumerate(template.sequence_ids)
                if sequence_id == 0
            ]
            self.samples[hypothesis] = (
                template.ids,
                template.type_ids,
                premise_indices[0],
                premise_indices[-1] + 1,
            )
        ids, types, start, end = self.samples[hypothesis]
        return (
            ids[:start] + window.tolist() + ids[end:],
            types[:start] + [types[start]] * len(window) + types[end:],
        )

    def _entailment_logits(
        self, encodings: Sequence[tuple[list[int], list[int]]]
    ) -> np.ndarray:
        ids, types = zip(*encodings)
        lengths = np.array([len(row) for row in ids])
        attention_mask = np.arange(lengths.max()) < lengths[:, None]

        def pad_sequences(sequences: Sequence[list[int]], pad_value: int) -> np.ndarray:
            matrix = np.full(attention_mask.shape, pad_value, np.int64)
            matrix[attention_mask] = list(chain.from_iterable(sequences))
            return matrix

        tensors = {
            "input_ids": pad_sequences(ids, self.padding_id),
            "attention_mask": attention_mask.astype(np.int64),
            "token_type_ids": pad_sequences(types, 0),
        }
        inputs = {
            model_input.name: tensors[model_input.name]
            for model_input in self.session.get_inputs()
        }
        return self.session.run(None, inputs)[0][:, self.entailment]


@lru_cache(maxsize=1)
def _load_model(folder: str) -> _OnnxModel | None:
    try:
        return _OnnxModel(Path(folder))
    except Exception:
        logger.warning(
            "The entailment model in %s cannot be loaded", folder, exc_info=True
        )
        return None
