"""Naive, row-by-row reference implementations of the library's computations."""

import functools
import math
import struct
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest


def quantile(values, probability):
    return sorted(values)[math.ceil(probability * len(values)) - 1]


def round_to_two_decimals(value):
    return float(Decimal(repr(float(value))).quantize(Decimal("0.01"), ROUND_HALF_UP))


def rank_tokens_by_frequency(tokens):
    counts = Counter(tokens)
    return sorted(counts, key=lambda token: (-counts[token], token.encode()))


def auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1, None] - scores[labels == 0]
    return (np.sign(margins).mean() + 1) / 2


def log_loss(labels, scores):
    clipped = np.clip(scores, 1e-7, 1 - 1e-7)
    return -np.log(np.where(np.asarray(labels) == 1, clipped, 1 - clipped)).mean()


def fit_isotonic_regression(labels, scores):
    """Fit isotonic regression with the max-min formula and return a prediction function."""
    thresholds, indices = np.unique(scores, return_inverse=True)
    cum_rows, cum_clicks = (
        np.r_[0, np.bincount(indices, weights).cumsum()] for weights in (None, labels)
    )
    fitted = np.zeros(len(thresholds))
    for start in range(len(thresholds)):
        means = (cum_clicks[start + 1 :] - cum_clicks[start]) / (
            cum_rows[start + 1 :] - cum_rows[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return lambda score: fitted[max(np.searchsorted(thresholds, score, "right") - 1, 0)]


def build_logistic_objective(features, labels, class_weights, l2):
    """Return the L2-regularized loss as a function of the weights (bias first), and its minimum."""
    labels = np.asarray(labels)
    sample_weights = np.asarray(class_weights)[labels] / len(labels)
    penalty = np.append(0, np.full(features.shape[1] - 1, l2))

    def objective(weights):
        logits = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + penalty @ weights**2
        )

    # The optimal weights lie in the row space, so Newton's method can run in fewer dimensions.
    basis = np.linalg.qr(features[:, 1:].T)[0]
    reduced = np.column_stack([features[:, 0], features[:, 1:] @ basis])
    ridge = 2 * penalty[: reduced.shape[1]]
    coef = np.zeros(reduced.shape[1])
    for _ in range(15):
        scores = 1 / (1 + np.exp(-reduced @ coef))
        hessian = (
            reduced.T * (sample_weights * scores * (1 - scores))
        ) @ reduced + np.diag(ridge)
        coef -= np.linalg.solve(
            hessian, reduced.T @ (sample_weights * (scores - labels)) + ridge * coef
        )
    return objective, objective(np.append(coef[0], basis @ coef[1:]))


class ClickModel:
    """Reference implementation of the stored click model's forward pass."""

    def __init__(self, spec, token_weights, layer_weights):
        self.spec = spec
        self.tokens = {(row["field"], row["token"]): row for row in token_weights}
        self.weights, self.biases = {}, {}
        for name in {row["layer"] for row in layer_weights}:
            units = [row for row in layer_weights if row["layer"] == name]
            units.sort(key=lambda row: row["unit"])
            self.weights[name] = np.array([row["weights"] for row in units])
            self.biases[name] = np.array([row["bias"] for row in units])

    def outputs(self, row, plain=False):
        w, b = self.weights, self.biases

        def normalize(values):
            return values if plain else values / max(np.linalg.norm(values), 1e-12)

        x = np.array([row[field] or 0 for field in self.spec.numbers], float)
        tokens = [self._token(field, row[field]) for field in self.spec.categories]
        numeric_embeddings = x[:, None] * w["num_scale"] + (
            0 if plain else w["num_shift"]
        )
        embeddings = np.vstack(
            [numeric_embeddings, *(token["embedding"] for token in tokens)]
        )
        linear = (
            b["linear"][0]
            + w["linear"][0] @ x
            + sum(t["linear_weight"] for t in tokens)
        )

        hidden = embeddings
        w_out = w["cross_out"][0]
        layer_logits = {}
        for k in (1, 2, 3):
            products = (embeddings[:, None, :] * hidden[None, :, :]).reshape(
                -1, embeddings.shape[1]
            )
            hidden = normalize(w[f"cross{k}"] @ products + b[f"cross{k}"][:, None])
            layer_logits[f"logit{k}"], w_out = (
                w_out[: len(hidden)] @ hidden.sum(axis=1),
                w_out[len(hidden) :],
            )
        cross = sum(layer_logits.values()) + plain * b["cross_out"][0]

        z = embeddings.ravel()
        for name in ("deep1", "deep2"):
            z = normalize(np.maximum(w[name] @ z + b[name], 0))
        deep = w["deep_out"][0] @ z + plain * b["deep_out"][0]

        logit = (1 if plain else w["head"][0, 0]) * (linear + cross + deep) + b["head"][
            0
        ]
        score = (1 + math.tanh(logit / 2)) / 2
        return dict(
            layer_logits,
            linear_logit=linear,
            cross_logit=cross,
            deep_logit=deep,
            score=score,
        )

    def _token(self, field, token):
        key = field, "__MISSING__" if token is None else token
        return self.tokens.get(key) or self.tokens[field, "[UNK]"]


def crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def checksum(data):
    crc = crc32c(data)
    return struct.pack("<I", (((crc >> 15) | (crc << 17)) + 0xA282EAD8) % 2**32)


def frame_record(payload):
    length = struct.pack("<Q", len(payload))
    return length + checksum(length) + payload + checksum(payload)


def parse_record_file(content):
    """Return the payloads before the first corrupt or truncated record, and the file's status."""
    payloads = []
    while content:
        if len(content) < 12:
            return payloads, "truncated"
        if checksum(content[:8]) != content[8:12]:
            return payloads, "bad_length"
        end = 12 + struct.unpack("<Q", content[:8])[0]
        if end + 4 > len(content):
            return payloads, "truncated"
        if checksum(content[12:end]) != content[end : end + 4]:
            return payloads, "bad_payload"
        payloads.append(content[12:end])
        content = content[end + 4 :]
    return payloads, "ok"


def encode_example(features):
    """Serialize ``{name: (kind, values)}`` as an Example; a kind of None leaves the list unset."""
    example = _build_example_class()()
    for name, (kind, values) in features.items():
        feature = example.features.feature[name]
        if kind:
            getattr(feature, kind).SetInParent()
            getattr(feature, kind).value.extend(values)
    return example.SerializeToString(deterministic=True)


def decode_example(payload):
    """Decode a payload to ``{name: (kind, values)}``, or None if it is not a valid Example."""
    message = pytest.importorskip("google.protobuf.message")
    try:
        features = _build_example_class().FromString(payload).features.feature
    except message.DecodeError:
        return None
    kinds = {name: feature.WhichOneof("kind") for name, feature in features.items()}
    return {
        n: (kind, list(getattr(features[n], kind).value))
        for n, kind in kinds.items()
        if kind
    }


def read_examples(folder):
    """Read all Examples from the TFRecord files under a folder, asserting no file is corrupt."""
    parsed_files = [
        parse_record_file(path.read_bytes())
        for path in sorted(folder.rglob("*.tfrecord"))
    ]
    assert all(status == "ok" for _, status in parsed_files)
    return [
        decode_example(payload) for payloads, _ in parsed_files for payload in payloads
    ]


_EXAMPLE_DEFINITION = """
name: "example.proto" syntax: "proto3"
message_type { name: "B" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
message_type { name: "F" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
message_type { name: "I" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_INT64 } }
message_type {
  name: "Feature" oneof_decl { name: "kind" }
  field { name: "bytes" number: 1 type: TYPE_MESSAGE type_name: ".B" oneof_index: 0 }
  field { name: "float" number: 2 type: TYPE_MESSAGE type_name: ".F" oneof_index: 0 }
  field { name: "int64" number: 3 type: TYPE_MESSAGE type_name: ".I" oneof_index: 0 }
}
message_type {
  name: "Features"
  field {
    name: "feature" number: 1 label: LABEL_REPEATED
    type: TYPE_MESSAGE type_name: ".Features.FeatureEntry"
  }
  nested_type {
    name: "FeatureEntry" options { map_entry: true }
    field { name: "key" number: 1 type: TYPE_STRING }
    field { name: "value" number: 2 type: TYPE_MESSAGE type_name: ".Feature" }
  }
}
message_type {
  name: "Example" field { name: "features" number: 1 type: TYPE_MESSAGE type_name: ".Features" }
}
"""


@functools.cache
def _build_example_class():
    """Build the Example message class using the official protobuf library."""
    pytest.importorskip("google.protobuf")
    from google.protobuf import descriptor_pb2, message_factory, text_format

    file_descriptor = text_format.Parse(
        _EXAMPLE_DEFINITION, descriptor_pb2.FileDescriptorProto()
    )
    return message_factory.GetMessages([file_descriptor])["Example"]
