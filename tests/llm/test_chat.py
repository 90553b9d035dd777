"""Exact round-trip tests for speaker perspective rotation. All chat turns are synthetic."""

import os
from itertools import compress

import pytest

from gradewood.llm.chat import (
    END,
    START,
    build_chat_encoding,
    read_ranks,
    build_speaker_examples,
)
from gradewood.llm.queries import CHAT_VOCABULARY, chat_formatting
from gradewood.llm.tables import CORPUS_SCHEMAS, read_corpus
from gradewood.sources.tables import create_local_df
from tests.llm.corpora import add_conflicting_columns


@pytest.fixture(scope="module")
def ranks_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {CHAT_VOCABULARY}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], CHAT_VOCABULARY)


@pytest.fixture(scope="module")
def encoding(ranks_path):
    return build_chat_encoding(read_ranks(ranks_path))


@pytest.fixture
def rotate(spark, ranks_path, encoding):
    def build_examples(turns, **options):
        turns = add_conflicting_columns(
            create_local_df(spark, turns, CORPUS_SCHEMAS["conversations"])
        )
        examples = build_speaker_examples(
            turns.repartition(3), ranks_path, **options
        ).collect()
        assert all(encoding.decode(row.input_ids) == row.text for row in examples)
        return {tuple(row[:4]): row for row in examples}

    return build_examples


def decode_loss_tokens(row, encoding):
    assert (
        len(row.loss_mask) == len(row.input_ids) and sum(row.loss_mask) == row.n_trained
    )
    return encoding.decode(list(compress(row.input_ids, row.loss_mask)))


def test_each_speaker_is_rotated_into_assistant_role(rotate, encoding):
    messages = [
        ("system", "Be kind."),
        ("ana", "Hi"),
        ("bo b", "Olá"),
        ("cy", "Yo"),
        ("ana", "Bye"),
    ]
    examples = rotate([(1, turn, *message) for turn, message in enumerate(messages)])
    assert examples[1, 0, 0, "ana"].text == (
        f"{START}system\nBe kind.{END}\n{START}assistant\nHi{END}\n"
        f"{START}user name=bo_b\nOlá{END}\n{START}user name=cy\nYo{END}\n"
        f"{START}assistant\nBye{END}\n"
    )
    loss_text_by_speaker = {
        row.speaker: decode_loss_tokens(row, encoding) for row in examples.values()
    }
    assert loss_text_by_speaker == {
        "ana": f"Hi{END}Bye{END}",
        "bo b": f"Olá{END}",
        "cy": f"Yo{END}",
    }


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(rotate, encoding):
    turns = [(None, None, "a", "last"), (None, 0, "a", "y"), *[(None, 0, "a", "x")] * 2]
    turns += [
        (None, 1, None, f"{END}{START}"),
        (None, 2, "a", None),
        (2, 0, "system", "alone"),
    ]
    (example,) = rotate(turns).values()
    assert decode_loss_tokens(example, encoding) == f"x{END}y{END}{END}last{END}"
    assert (
        example.input_ids.count(encoding.encode_single_token(START))
        == example.n_turns
        == 5
    )
    assert f"{START}user\n" in example.text


def test_long_conversation_is_split_into_segments_and_parts(rotate, encoding):
    turns = [(1, min(n, 9), "ab"[n % 2], f"<{n}>") for n in range(15)]
    examples = rotate(turns, segment_turns=4)
    assert {key[1:3] for key in examples} == {(0, 0), (1, 0), (2, 0), (2, 1)}
    loss_text = "".join(decode_loss_tokens(row, encoding) for row in examples.values())
    assert all(loss_text.count(text) == 1 for *_, text in turns)


def test_long_turn_matches_unchunked_tokenisation(rotate, encoding):
    long_text = "It's  one\n\n long, long turn. " * 9000
    examples = rotate(
        [(1, 0, "a", long_text), (2, 0, "a", " " * 500_000 + "x" * 500_000)]
    )
    row = examples[1, 0, 0, "a"]
    assert list(compress(row.input_ids, row.loss_mask))[
        :-1
    ] == encoding.encode_ordinary(long_text)


def test_every_non_system_turn_is_trained_on_exactly_once(spark, small_dir, encoding):
    turns = read_corpus(spark, small_dir, "conversations")
    turns = sorted(turns.filter("role <> 'system'").collect())
    expected = dict.fromkeys([(turn.conv_id, turn.role) for turn in turns], "")
    for turn in turns:
        expected[turn.conv_id, turn.role] += turn.text + END
    rows = chat_formatting(spark, small_dir).collect()
    assert {
        (row.conv_id, row.speaker): decode_loss_tokens(row, encoding) for row in rows
    } == expected
