"""Chat formatting by perspective rotation: each participant is rendered as the assistant.

A dialogue is rendered in ChatML, once for every participant::

    <|im_start|>user name=ana
    Is it ready?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>
"""

import base64
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewood.llm.columns import text_or_empty
from gradewood.llm.words import split_batches

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"

# Pre-tokenisation pattern, applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY_BYTES = 64 * 2**20

# Long texts are chunked at word boundaries, which leaves the tokens unchanged. Only a run of
# 20,000 characters without a boundary gets a hard split, since merging it whole can overflow.
_TEXT_CHUNK_PATTERN = re.compile(
    r".{1,20000}(?:\Z|(?<=\S)(?= \S))|.{1,20000}", re.DOTALL
)
_TOKENS_PER_BATCH = 2**20

_EXAMPLE_ARROW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "part": pa.int32(),
        "speaker": pa.string(),
        "n_turns": pa.int32(),
        "text": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "n_trained": pa.int64(),
    }
)
_EXAMPLE_SCHEMA = (
    "conv_id bigint, segment bigint, part int, speaker string, n_turns int, text string, "
    "input_ids array<int>, loss_mask array<boolean>, n_trained bigint"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a tiktoken rank file, which only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary.")
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, entries)}


def build_chat_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a tokenizer with the turn start and end special tokens appended to the vocabulary."""
    next_id = max(ranks.values()) + 1
    special_tokens = {START: next_id, END: next_id + 1}
    return tiktoken.Encoding(
        "chat",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def build_speaker_examples(
    turns: DataFrame, ranks_path: str, segment_turns: int = 1024
) -> DataFrame:
    """Build one training example for each participant in each conversation.

    Every ``role`` except ``system`` is a participant. Each example renders one participant as the
    assistant and the others as named users. The loss mask is true for the assistant's text tokens
    and end-of-turn tokens. Special tokens inside a text are encoded as plain text.

    Turns are numbered from 0. Conversations longer than ``segment_turns`` are split into segments,
    each rendered independently for its own speakers, so no task holds an unbounded conversation.
    If duplicate turn numbers push a segment over the limit, it is split further into parts.

    Turns are deduplicated and ordered by ``turn``, then role and text. A null turn number sorts
    last in segment 0, null text is treated as empty, and null ids form one conversation. A turn
    with a null role is rendered as an unnamed user and excluded from the loss. Empty input and
    conversations without participants produce no rows. Other columns are not read.

    Returns ``conv_id``, ``segment``, ``part``, ``speaker``, ``n_turns``, the rendered ``text``, its
    ``input_ids``, their ``loss_mask``, and ``n_trained``, the number of true values in the mask.

    Args:
        ranks_path: path to a byte-level BPE vocabulary in tiktoken rank format.
    """
    ranks = turns.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    turns = turns.select(
        F.col("conv_id").cast("bigint"),
        F.expr(f"coalesce(bigint(turn) DIV {int(segment_turns)}, 0)").alias("segment"),
        "turn",
        F.make_valid_utf8("role").alias("role"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    sorted_turns = turns.repartition("conv_id", "segment").sortWithinPartitions(
        "conv_id", "segment", F.asc_nulls_last("turn"), "role", "text"
    )
    return sorted_turns.mapInArrow(
        partial(_render_example_batches, ranks=ranks, limit=segment_turns),
        _EXAMPLE_SCHEMA,
    )


def _render_example_batches(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast, limit: int
) -> Iterator[pa.RecordBatch]:
    encoding = build_chat_encoding(ranks.value)
    rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
    examples, token_count = [], 0
    for dialogue_key, dialogue in _iter_dialogues(rows, limit):
        for example in _iter_speaker_examples(dialogue, encoding):
            examples.append(dialogue_key | example)
            token_count += len(example["input_ids"])
            if token_count >= _TOKENS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(examples, _EXAMPLE_ARROW_SCHEMA)
                examples, token_count = [], 0
    yield pa.RecordBatch.from_pylist(examples, _EXAMPLE_ARROW_SCHEMA)


def _iter_dialogues(
    rows: Iterable[dict], limit: int
) -> Iterator[tuple[dict, list[dict]]]:
    deduplicated = (row for row, _ in groupby(rows))
    for (conv_id, segment), turns in groupby(
        deduplicated, itemgetter("conv_id", "segment")
    ):
        part = 0
        while dialogue := list(islice(turns, limit)):
            yield {"conv_id": conv_id, "segment": segment, "part": part}, dialogue
            part += 1


def _iter_speaker_examples(
    dialogue: list[dict], encoding: tiktoken.Encoding
) -> Iterator[dict]:
    """Yield one example per speaker, tokenising each turn's text only once."""

    def encode(text: str) -> list[int]:
        return list(
            chain.from_iterable(
                map(encoding.encode_ordinary, _TEXT_CHUNK_PATTERN.findall(text))
            )
        )

    start_id, end_id = map(encoding.encode_single_token, (START, END))
    newline_ids = encode("\n")
    bodies = [np.array([*encode(turn["text"]), end_id], np.int32) for turn in dialogue]
    roles = {turn["role"] for turn in dialogue}
    for speaker in sorted(roles - {None, SYSTEM}):
        headers = {role: _header(role, speaker) for role in roles}
        header_ids = {
            role: [start_id, *encode(header)] for role, header in headers.items()
        }
        spans, span_mask = [], []
        for turn, body_ids in zip(dialogue, bodies):
            spans += [header_ids[turn["role"]], body_ids, newline_ids]
            span_mask += [False, turn["role"] == speaker, False]
        loss_mask = np.repeat(span_mask, [len(span) for span in spans])
        yield {
            "speaker": speaker,
            "n_turns": len(dialogue),
            "text": "".join(
                f"{START}{headers[t['role']]}{t['text']}{END}\n" for t in dialogue
            ),
            "input_ids": np.concatenate(spans, dtype=np.int32),
            "loss_mask": loss_mask,
            "n_trained": int(loss_mask.sum()),
        }


def _header(role: str | None, speaker: str) -> str:
    if role == speaker:
        return "assistant\n"
    if role == SYSTEM:
        return "system\n"
    return "user\n" if role is None else f"user name={'_'.join(role.split())}\n"
