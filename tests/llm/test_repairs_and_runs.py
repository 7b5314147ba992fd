"""Conversation repair, periodic runs and token files on small rows that include odd ones.

All turns and texts here are made up for the tests.
"""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from aidledger.llm import conversation_repair, corpora, periodic_runs, token_files
from aidledger.llm.tokens import WordTokenizer

TURNS = "conv_id bigint, turn bigint, role string, text string, audit string"
DOCS = "doc_id bigint, text string, runs string, start bigint"


def test_repaired_conversations_take_turns(spark):
    rows = [
        (1, 2, "assistant", "Fine."), (1, 1, "user", "Hello."), (1, 5, "assistant", "Fine."), (1, 9, "tool", "Left."),
        (2, None, None, None), (2, None, "user", " \n"),
        (3, 1, "system", "Be kind."), (3, 2, "assistant", "Hi!"),
        (4, 1, "user", "Cut of"), (4, 2, "assistant", "Yes."), (4, 2, "assistant", "Yes."),
        (None, 1, "user", "a?"), (None, 2, "assistant", "b."),
    ]
    turns = spark.createDataFrame([(*row, "clash") for row in rows], TURNS)
    audits = conversation_repair.audit_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {
        1: (5, 0, 1, 0, 2, 4, "KKDD"), 2: (0, 2, 0, 0, 1, 4, "DD"), 3: (0, 0, 0, 0, 1, 1, "RK"),
        4: (0, 0, 1, 1, 1, 6, "DDD"), None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = [tuple(r) for r in conversation_repair.repair_conversations(turns, audits).collect()]
    assert sorted(repaired, key=str) == sorted([
        (3, 0, "R", "user", "Be kind."), (3, 1, "K", "assistant", "Hi!"),
        (1, 0, "K", "user", "Hello."), (1, 1, "K", "assistant", "Fine."), (None, 0, "K", "user", "a?"), (None, 1, "K", "assistant", "b."),
    ], key=str)
    none = turns.where("false")
    assert conversation_repair.audit_conversations(none).count() == 0
    listed = spark.createDataFrame([(7,)], "conv_id bigint")
    assert [tuple(r)[1:-1] for r in corpora.conversation_repairs(none, listed).collect()] == [(0, 0, 0, 0, 0, 0, "")]


def test_the_least_of_the_cheapest_repairs_is_taken_in_long_conversations():
    repair = conversation_repair.least_audits
    fine = [conversation_repair.FINE]
    assert repair([(["u", "a"] * 5000, fine * 10_000), ([], []), (["u"], fine)]) == [(0, "KK" * 5000), (0, ""), (2, "D")]
    cost, audit = repair([(["u"] * 4001, fine * 4001)])[0]
    assert (cost, audit) == (2002, "D" + "KR" * 2000)


def plain_runs(words, least):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(least, 3 * period):
                    found.setdefault((start, at - start), period)
                start = at - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_those_found_period_by_period():
    rng = random.Random(5)
    for _ in range(600):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 90))]
        if words:
            start, period = rng.randrange(len(words)), rng.randint(1, 12)
            for at in range(start + period, min(len(words), start + rng.randint(0, 80))):
                words[at] = words[at - period]
        assert periodic_runs.runs_of(words, 3) == plain_runs(words, 3)
        assert periodic_runs.word_runs(words) == plain_runs(words, 24)


def test_collapsed_texts_keep_the_first_period(spark):
    texts = {1: "so " + "la li\tlu " * 9 + "end", 2: None, 3: "", 4: "x y " * 40_000, 5: "la li lu " * 7, 6: "a b"}
    rows = [(number, text, "clash", 0) for number, text in texts.items()]
    frame = spark.createDataFrame(rows + rows[:1], DOCS)
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(frame).collect()]
    one = (1, [(1, 27, 3)], "so la li lu end")
    assert sorted(found) == [
        one, one, (2, [], ""), (3, [], ""), (4, [(0, 40_000, 1)], "x y"), (5, [], "la li lu " * 6 + "la li lu"), (6, [], "a b"),
    ]
    assert corpora.periodic_passages(frame.where("false")).count() == 0


def test_token_files_hold_every_document_in_order(spark, work_dir):
    texts = [(5, "one two three"), (3, None), (9, ""), (3, "again"), (None, "no number"), (7, "long words " * 30_000), (4, "日本 <|x|>")]
    frame = spark.createDataFrame([(number, text, "clash", 0) for number, text in texts], DOCS).repartition(3)
    folder = f"file://{work_dir}/tokens"
    parts = token_files.write_token_files(frame, folder)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
    expected = [(number, len(ids(text)), zlib.crc32(ids(text).tobytes())) for number, text in texts]
    rows = sorted(token_files.document_digests(spark, folder, documents_per_task=2).collect(), key=lambda r: r.start)
    assert sorted([(r.doc_id, r.n_tokens, r.ids_crc32) for r in rows], key=str) == sorted(expected, key=str)
    assert [r.doc_id for r in rows] == [None, 3, 3, 4, 5, 7, 9]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    files = token_files.TokenFiles(folder, [r.asDict() for r in parts.collect()])
    assert len(files) == len(rows)
    assert [zlib.crc32(files[place].astype("<u4").tobytes()) for place in range(len(files))] == [r.ids_crc32 for r in rows]
    assert token_files.write_token_files(frame.where("false"), f"{folder}-empty").count() == 0
    assert token_files.document_digests(spark, f"{folder}-empty").count() == 0


def test_a_batch_of_texts_has_each_part_encoded_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["One two,", None, "two one. It's TWO!", " \n", "日本 two", "one, <|x|>", "'s ''s don't_x 25"] * 3
    words = WordTokenizer(path, max_words=1)
    encoded, tokenizer = [], words.for_parts

    class Counted:
        def encode_batch_fast(self, parts, **options):
            encoded.extend(" ".join(parts).split())
            return tokenizer.encode_batch_fast(parts, **options)

    words.for_parts = Counted()
    found = words.encode(texts)
    whole = [words.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in found] == whole
    assert len(encoded) == len(set(encoded)) and {"one", "two", ",", "'s"} <= set(encoded)
    assert words.encode(texts) == found


def test_words_with_signs_take_no_room_beside_their_parts():
    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "One, two. (one) two's ONE two 2two"
    (found,) = words.encode([text])
    assert np.frombuffer(found, dtype="<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    assert set(words.words) == {"one", "two", ",", ".", "(", ")", "'s", "2"}


def test_encoding_takes_no_more_memory_for_more_texts():
    """The working memory is that of some texts at a time, however many come at once."""
    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text, usual, peaks = "ab cd " * 5_000, pa.default_memory_pool(), []
    for count in (20, 200):
        pool = pa.proxy_memory_pool(usual)
        pa.set_memory_pool(pool)
        try:
            encoded = words.encode([text] * count)
        finally:
            pa.set_memory_pool(usual)
        assert encoded == words.encode([text]) * count
        peaks.append(pool.max_memory())
    assert 0 < peaks[1] < 2 * peaks[0]
