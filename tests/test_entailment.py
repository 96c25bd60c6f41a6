"""Tests for zero-shot routing, using a toy ONNX model.

The model's entailment logit is the number of words a text shares with a hypothesis. Inference fails on the word "poison".
"""

import json
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest

from paxdesk.jobs.triage import route_clauses
from paxdesk.lexicon import AIRLINE_LEXICON
from paxdesk.models.entailment import WINDOW_OVERLAP, WINDOW_TOKENS, EntailmentRouter
from paxdesk.operators import triage
from paxdesk.plans.triage import queries
from paxdesk.sources.tables import local_table, table_path
from tests.comparing import read_report, records, run_reference_sql

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")

WORDS = ["[PAD]", "[UNK]", "[SEP]", "baggage", "digital", "ticketing", "poison"]
FLOAT, INT64 = 1, 7


def encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    encoded = b""
    for field_number, value in fields:
        payload = value.encode() if isinstance(value, str) else value
        if isinstance(payload, int):
            encoded += encode_varint(field_number << 3) + encode_varint(payload)
        else:
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def build_toy_onnx_model() -> bytes:
    def make_node(op_type: str, inputs: list[str], output: str):
        return 1, encode_protobuf_message(
            *[(1, name) for name in inputs], (2, output), (4, op_type)
        )

    def make_initializer(name: str, values: np.ndarray):
        data_type = INT64 if values.dtype == np.int64 else FLOAT
        return 5, encode_protobuf_message(
            *[(1, size) for size in values.shape],
            (2, data_type),
            (8, name),
            (9, values.tobytes()),
        )

    def make_value_info(name: str, data_type: int) -> bytes:
        return encode_protobuf_message(
            (1, name),
            (2, encode_protobuf_message((1, encode_protobuf_message((1, data_type))))),
        )

    graph = encode_protobuf_message(
        make_node("Gather", ["one_hot", "input_ids"], "per_token"),
        make_node("ReduceSum", ["per_token", "token_axis"], "summed"),
        make_node("Squeeze", ["summed", "token_axis"], "counts"),
        make_node("Sub", ["counts", "one"], "surplus"),
        make_node("Relu", ["surplus"], "shared"),
        make_node("MatMul", ["shared", "to_logits"], "logits"),
        (2, "toy"),
        make_initializer(
            "one_hot", np.eye(len(WORDS) - 1, dtype=np.float32)[:, 3:].copy()
        ),
        make_initializer("token_axis", np.array([1], dtype=np.int64)),
        make_initializer("one", np.ones(1, dtype=np.float32)),
        make_initializer("to_logits", np.array([[0, 0, 1]] * 3, dtype=np.float32)),
        (11, make_value_info("input_ids", INT64)),
        (12, make_value_info("logits", FLOAT)),
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
    )


@pytest.fixture(scope="module")
def toy_model(tmp_path_factory) -> Path:
    model_dir = tmp_path_factory.mktemp("toy-model")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(
            {word: idx for idx, word in enumerate(WORDS)}, "[UNK]"
        )
    )
    tokenizer.normalizer = tokenizers.normalizers.Lowercase()
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "$A", "$A [SEP] $B:1", [("[SEP]", 2)]
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "config.json").write_text(
        json.dumps({"label2id": {"contradiction": 0, "neutral": 1, "entailment": 2}})
    )
    (model_dir / "model.onnx").write_bytes(build_toy_onnx_model())
    return model_dir


def routing(spark, model_dir: Path, texts) -> dict[str, tuple]:
    texts_df = local_table(spark, [(text,) for text in texts], "text string").coalesce(
        1
    )
    routed_df = triage.assess_texts(
        texts_df, "text", scorers=[EntailmentRouter.load(spark, str(model_dir)).reroute]
    )
    return {
        row.text: (row.department, row.department_confidence, row.routing_engine)
        for row in routed_df.collect()
    }


def test_model_routes_full_texts_and_falls_back_to_anchors_on_failure(spark, toy_model):
    single_match_confidence = round(np.e / (np.e + 5), 4)
    expected = {
        "the digital thing lost my luggage": (
            "Digital Support",
            single_match_confidence,
            "entailment",
        ),
        "filler " * 5 * WINDOW_TOKENS
        + "ticketing": (
            "Reservations & Ticketing",
            single_match_confidence,
            "entailment",
        ),
        "": ("Flight Operations", round(1 / 6, 4), "entailment"),
        "poison in the digital luggage": ("Baggage Services", 0.82, "anchors"),
    }
    assert routing(spark, toy_model, expected) == expected


def test_each_window_of_distinct_text_is_scored_once_per_department(spark, toy_model):
    texts = [
        "filler " * (n_tokens - 1) + "digital"
        for n_tokens in (1, 225, 256, 257, 480, 481)
    ]
    texts += [
        "filler " * offset + "digital" + " filler" * 99
        for offset in (223, 224, 255, 256)
    ]
    tokenizer = tokenizers.Tokenizer.from_file(str(toy_model / "tokenizer.json"))
    expected = []
    for text in texts:
        encoding = tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(WINDOW_TOKENS, stride=WINDOW_OVERLAP)
        expected += [
            (
                sha256(text.encode()).hexdigest(),
                window_idx,
                dept_idx,
                float("digital" in window.tokens and "Digital" in name),
            )
            for window_idx, window in enumerate([encoding, *encoding.overflowing])
            for dept_idx, name in enumerate(AIRLINE_LEXICON.departments)
        ]
    texts_df = local_table(
        spark, [(text,) for text in [*texts, None] * 3], "text string"
    ).repartition(3)
    logits_df = EntailmentRouter.load(spark, str(toy_model)).window_logits(
        texts_df, "text"
    )
    assert sorted(logits_df.collect()) == sorted(expected)


def test_full_text_falls_back_to_anchors_when_one_window_fails(spark, toy_model):
    text = "digital luggage " + "filler " * 2 * WINDOW_TOKENS + "poison"
    assert routing(spark, toy_model, [text]) == {
        text: ("Baggage Services", 0.82, "anchors")
    }


def test_local_model_is_distributed_as_spark_archive(spark, toy_model):
    router = EntailmentRouter.load(spark, str(toy_model))
    assert any(
        name.endswith(router.shipped_name) for name in spark.sparkContext.listArchives
    )


def test_routing_falls_back_to_anchors_when_model_fails_to_load(spark, tmp_path):
    (tmp_path / "config.json").write_text("{}")
    assert routing(spark, tmp_path, ["no luggage"]) == {
        "no luggage": ("Baggage Services", 0.82, "anchors")
    }


def test_query_uses_configured_model(spark, toy_model, small_data):
    session = spark.newSession()
    session.conf.set(queries.ENTAILMENT_MODEL_SETTING, str(toy_model))
    rows = records(queries.zero_shot_department_routing(session, small_data))
    assert len(rows) == len(run_reference_sql("split_clauses", small_data))
    for row in rows:
        assert (row["routing_engine"], row["department"]) == (
            "entailment",
            row["candidates"][0]["department"],
        )
        assert sum(
            candidate["share"] for candidate in row["candidates"]
        ) == pytest.approx(1, abs=6 * 0.00005)


def test_routes_with_model_stored_as_table_and_reports_fallbacks_for_invalid_model(
    spark, small_data, tmp_path
):
    requests_path = table_path(small_data, "triage_requests")
    n_clauses = len(run_reference_sql("split_clauses", small_data))
    routed = records(
        route_clauses(
            spark,
            requests_path,
            table_path(small_data, "entailment_model"),
            str(tmp_path),
        )
    )
    assert read_report(tmp_path) == {"clauses": n_clauses, "fallbacks": 0}
    luggage_departments = [
        row["department"] for row in routed if "luggage" in row["issue_description"]
    ]
    assert luggage_departments.count("Baggage Services") > len(luggage_departments) / 2

    (tmp_path / "broken").mkdir()
    (tmp_path / "broken/config.json").write_text("{}")
    route_clauses(spark, requests_path, f"{tmp_path}/broken", str(tmp_path))
    assert read_report(tmp_path) == {"clauses": n_clauses, "fallbacks": n_clauses}
