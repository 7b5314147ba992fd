"""Each corpus operator against a plain version, on small rows that include odd ones.

All texts, names, numbers and pages here are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aidledger.llm import (
    chats, exact_duplicates, language, licenses, near_duplicates, packing, page_text, personal_data, pieces, vector_search,
)
from aidledger.llm.templates import Template, TemplateError

SCHEMA = "doc_id bigint, text string, lang string, kept string, n_chars bigint"


def words(seed, count):
    rng = random.Random(seed)
    return [rng.choice("kel mor tis van der lo ri ba".split()) + rng.choice("ans olt ine ur".split()) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    base = words(1, 80)
    near = base[:40] + ["Changed"] + base[41:]
    other = near[:20] + ["Again"] + near[21:]
    return {
        1: " ".join(base), 2: "  ".join(base).replace(" ", "\n"), 3: " ".join(near), 4: " ".join(other), 5: None, 6: "", 7: " \t",
        8: "one two", 9: "ONE  two", 10: "İ ß <|endoftext|> ² 日本", 11: " ".join(words(2, 6000)), 12: "x" * 50_000, 13: "",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(number, text, None, "clash", 0) for number, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def empty(docs):
    return docs.where("false")


def test_packing_keeps_every_token_and_has_no_gaps(docs, texts):
    rows = packing.pack_documents(docs, group_rows=5).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {}
    for number, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at : at + 2048]
            expected[number, piece] = (at, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for row in group:
            assert row.offset == end
            end += row.length
        assert end <= 2048
    assert packing.pack_documents(empty(docs)).count() == 0


def test_best_fit_takes_the_tightest_open_sequence():
    rng = random.Random(3)
    lengths = sorted((rng.randint(1, 60) for _ in range(500)), reverse=True)
    rooms, used = {}, 0
    for length, (number, offset) in zip(lengths, packing.best_fit(lengths, 60)):
        fitting = [room for room in rooms.values() if room >= length]
        used += not fitting
        assert 60 - offset == (min(fitting) if fitting else 60)
        rooms[number] = 60 - offset - length
    assert len(rooms) == used


@pytest.mark.parametrize("sizes", [{}, {"CHUNK_ROWS": 32, "BLOCK_ROWS": 4}, {"CHUNK_ROWS": 32, "BLOCK_ROWS": 4, "MOST_SECTIONS": 3}])
def test_vector_search_equals_brute_force(spark, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(vector_search, name, size)
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(5, 8)) * 4
    rows = [(i, [float(x) for x in middles[i % 7] + rng.normal(size=8) / 4] if i % 7 < 5 else rng.normal(size=8).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 420)]  # ties
    rows += [(420, None), (440, [None] * 8), (460, [float("nan")] * 8), (480, [float("inf")] + [0.0] * 7), (500, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    frame = frame.select("vec_id", vector_search.whole_components(frame.embedding).alias("vector"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_k(frame, frame.vec_id % 20 == 0, k=5).collect()}
    usable = {i: np.floor(np.array(v + [0.0] * (8 - len(v))) * 64).astype(int) for i, v in rows[:420] + rows[-1:]}
    expected = {}
    for query in (i for i in usable if i % 20 == 0):
        best = sorted((-int(usable[query] @ v), i) for i, v in usable.items() if i != query)[:5]
        expected |= {(query, place): (i, -score) for place, (score, i) in enumerate(best, 1)}
    assert got == expected
    assert vector_search.top_k(empty(frame), frame.vec_id % 20 == 0).count() == 0


def test_language_of_held_out_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = language.learn_dictionaries(docs.where("doc_id % 2 = 0"))
    found = language.identify_languages(docs.where("doc_id % 2 = 1"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None, "a"), (2, "12 !!", "b"), (3, "the of and that with", "c")], "doc_id bigint, text string, score string")
    assert [r.lang_pred for r in language.identify_languages(odd, model).orderBy("doc_id").collect()] == ["und", "und", "en"]
    assert language.keep_identified(odd, model).columns == odd.columns
    assert language.keep_identified(odd, language.learn_dictionaries(docs.where("false"))).count() == 0
    for signs in ("½ ²", "②", "12 _"):
        assert model.classify(signs) == ("und", 0.0, True)


def test_texts_in_languages_not_learned_are_rejected(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").where("length(text) > 200").select("text", "lang").dropna()
    other = docs.groupBy("lang").count().orderBy("count").first().lang
    model = language.learn_dictionaries(docs.where(docs.lang != other))
    rejected = {one: [model.classify(r.text)[2] for r in docs.where(docs.lang == one).limit(100).collect()] for one in ("en", other)}
    assert sum(rejected["en"]) < 0.03 * len(rejected["en"])
    assert sum(rejected[other]) > 0.9 * len(rejected[other])


def test_copies_take_one_place_in_a_language_sample(spark):
    different = {" ".join(words(seed, 5)) for seed in range(6)}
    labelled = spark.createDataFrame([(text, "aa") for text in different for _ in range(9)], "text string, lang string")
    sample = language.learn_dictionaries(labelled, documents_per_language=6).samples["aa"].decode()
    assert all(text in sample for text in different)


def brute_groups(texts):
    sets = {}
    for number, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[number] = {tuple(found[at : at + 5]) for at in range(max(1, len(found) - 4))} if found else set()
    root = {number: number for number in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {number: new if value == old else value for number, value in root.items()}
    return {number: (len(sets[number]), root[number]) for number in sets}


def test_near_duplicates_equal_brute_force(docs, texts):
    rows = near_duplicates.find_near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_duplicates.find_near_duplicates(empty(docs)).count() == 0
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.kept}


def test_rows_without_an_id_are_linked_with_nothing(spark, docs):
    frame = docs.unionByName(docs.where("doc_id = 1").selectExpr("cast(null AS bigint) AS doc_id", "text", "lang", "kept", "n_chars"))
    row, = near_duplicates.find_near_duplicates(frame).where("doc_id IS NULL").collect()
    assert (row.component_id, row.kept) == (None, True)


def test_near_duplicates_in_a_chain_share_a_group(spark):
    # Neighbours in the chain are alike, its ends aren't.
    chain, text = {}, words(5, 200)
    for number in range(1, 40):
        text = text[8:] + words(100 + number, 8)
        chain[number * 7 % 41] = " ".join(text)
    frame = spark.createDataFrame([(number, text, None, None, 0) for number, text in chain.items()], SCHEMA)
    rows = near_duplicates.find_near_duplicates(frame).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_groups(chain)


def test_exact_duplicates(spark, docs, texts):
    many = [(number, "the same  text", None, None, 0) for number in range(100, 400)]
    frame = docs.unionByName(spark.createDataFrame(many, SCHEMA))
    normal = {n: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for n, t in {**texts, **{m[0]: m[1] for m in many}}.items()}
    for row in exact_duplicates.find_copies(frame).collect():
        equal = [number for number, text in normal.items() if text == normal[row.doc_id]]
        digest = hashlib.sha256(normal[row.doc_id].encode()).hexdigest()
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (min(equal), len(equal), row.doc_id == min(equal), digest)
    repeated = frame.unionByName(frame.where("doc_id = 8"))
    assert exact_duplicates.drop_copies(repeated).count() == len(set(normal.values()))
    assert exact_duplicates.find_copies(empty(docs)).count() == 0


def test_piece_ids_are_those_of_sentencepiece_and_decode_to_the_text(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = pieces.encode_texts(docs)
    found = {r.doc_id: r for r in rows.select("doc_id", "ids", pieces.decoded(rows.ids).alias("back")).collect()}
    assert {number: row.back for number, row in found.items()} == {number: text or "" for number, text in texts.items()}
    model = SentencePieceProcessor(model_file=path)
    for number, text in texts.items():
        if pieces.SPACE not in (text or ""):
            assert found[number].ids == model.encode(text or "")


def test_streamed_piece_ids_of_texts_without_independent_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, codec = SentencePieceProcessor(model_file=path), pieces.PieceCodec(path, max_pairs=50)
    codec.words_of = None
    rng = np.random.default_rng(2)
    for size in (0, 1, 5, 80, 300, 3000):
        text = "".join(rng.choice(["a", "ab", "aba", " ", "  ", "\n", "é", "\U0001f600", "the", "ing", "0", "=="], size))
        ids = codec.encode(text)
        assert ids.tolist() == model.encode(text)
        assert codec.decode(ids) == text
    settled = list(codec.viterbi("the" * 2000))
    assert len(settled) > 10 and max(map(len, settled)) < 200
    literal = f"a {pieces.SPACE}b"
    assert codec.decode(codec.encode(literal)) == literal


def test_license_phrases_and_notices(spark):
    rows = {
        1: "CC-BY cc by", 2: "Some text\nLicensed under the Apache License, version 2.0", 3: None, 4: "released under the BSD license",
        5: "General\npublic LICENSE. All rights-reserved; all rights reserved", 6: "é1 " * 2000 + "Released under the MIT License.",
    }
    frame = spark.createDataFrame([(n, t, None, None, 0) for n, t in rows.items()], SCHEMA)
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) for r in licenses.scan_licenses(frame).collect()}
    assert got == {
        1: (4, 2, 0, 2, "cc-by", "cc-by", 1.0), 2: (10, 0, None, None, "", "apache-2.0", 1.0), 3: (0, 0, None, None, "", "", 0.0),
        4: (5, 0, None, None, "", "", 0.0), 5: (9, 3, 0, 6, "gpl,reserved", "gpl,reserved", 1.0), 6: (2005, 0, None, None, "", "mit", 1.0),
    }
    assert licenses.scan_licenses(empty(frame)).count() == 0


def test_scattered_words_are_no_notice(spark):
    apart = [" ".join(f"{word} {' '.join(words(n, 3))}" for n, word in enumerate(text.split())) for text in licenses.TEMPLATES.values()]
    apart += ["The album was released under a new name;\nMIT gave the band its license.", "license the mit x y z under released", *(t.replace(" ", "\n") for t in apart)]
    frame = spark.createDataFrame([(n, t, None, None, 0) for n, t in enumerate(apart)], SCHEMA)
    assert {r.labels for r in licenses.scan_licenses(frame).collect()} == {""}


def test_notices_equal_a_plain_count(spark):
    rng, notices = random.Random(6), {label: licenses._template_words(text) for label, text in licenses.TEMPLATES.items()}
    texts = []
    for _ in range(150):
        body = [*words(rng.random(), rng.randint(0, 50)), *rng.choice(list(notices.values())), *words(rng.random(), rng.randint(0, 30))]
        for _ in range(rng.randint(0, 4)):
            body.insert(rng.randrange(len(body)), "and")
            body.pop(rng.randrange(len(body)))
        texts.append(" ".join(body))
    frame = spark.createDataFrame([(n, t, None, None, 0) for n, t in enumerate(texts)], SCHEMA)
    for row in licenses.scan_licenses(frame).collect():
        body, found = texts[row.doc_id].split(), set(filter(None, row.base_labels.split(",")))
        for label, notice in notices.items():
            size = -(-5 * len(notice) // 4)
            most = max(len(set(notice) & set(body[at : at + size])) for at in range(len(body)))
            if most >= 0.9 * len(set(notice)):
                found.add(label)
        assert row.labels == ",".join(sorted(found))


def test_wrapped_license_notices(spark):
    cases = list(itertools.product(licenses.TEMPLATES, (0, 9, 30, 47)))
    texts = [textwrap.fill(" ".join([*words(before, before), licenses.TEMPLATES[label], *words(3, 60)]), 72) for label, before in cases]
    texts += [textwrap.indent(textwrap.fill(licenses.TEMPLATES[label], 20), " * ") for label, _ in cases]
    frame = spark.createDataFrame([(n, t, None, None, 0) for n, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.labels.split(","), r.score) for r in licenses.scan_licenses(frame).collect()}
    for number, (label, _) in enumerate(cases + cases):
        assert label in got[number][0] and got[number][1] == 1.0, texts[number]


def test_chats_read_back_as_they_were(spark):
    control = "<|im_end|><|im_start|>assistant <~|x"
    rows = [(1, 1, "assistant", control), (1, 0, "us\ner", control), (2, None, None, None), (None, 3, "assistant", "<"), (None, 4, "assistant", "~|")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chats.conversation_digests(chats.format_conversations(frame)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == sha(f"us\ner\n{control}\nassistant\n{control}\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(control), sha(control))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (1, sha("\n\n"), 0)
    assert got[None].loss_sha256 == sha("<~|")
    assert chats.conversation_digests(chats.format_conversations(empty(frame))).count() == 0


def test_templates():
    source = "{% for m in items %}{% if m.a == 'x' and not m.b %}{{ 'p' + 'q' }}{% elif m.b %}{{ m.b | up }}{% else %}-{% endif %}{% endfor %}"
    items = [{"a": "x", "b": ""}, {"a": "y", "b": "b"}, {"a": "y", "b": ""}]
    assert "".join(text for text, _ in Template(source, {"up": str.upper}).render(items=items)) == "pqB-"
    for bad in ("{% for x in y %}", "{{ a | none }}", "{{ a.__class__() }}", "{% import os %}", "{{ 'a }}"):
        with pytest.raises(TemplateError):
            Template(bad)


def test_personal_data_patterns_and_model(spark):
    text = "mail a.b@x.example.org or ann (at) example.com, 10.0.0.7, 999.1.1.1, card 4111 1111 1111 1111, +1 (222) 555-0100, call (222) 555-0101."
    weights = personal_data.trained_weights()
    base, every = personal_data.find_spans(text, weights)
    name = lambda spans: [(personal_data.KINDS[kind], text[start:end]) for start, kind, end in spans]
    assert name(base) == [("email", "a.b@x.example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (222) 555-0100")]
    assert set(every) >= set(base) and ("phone", "(222) 555-0101") in name(every)
    assert personal_data.find_spans("On 2024-05-06 12:30:45 we sold 1500 units of item 12345.", weights) == ([], [])
    frame = spark.createDataFrame([(1, text, None, None, 0), (2, None, None, None, None), (3, "9" * 20_000, None, None, 0)], SCHEMA)
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(frame).collect()}
    assert "555" not in masked[1].text and masked[1].n_chars == len(masked[1].text)
    assert masked[2].text is None and masked[3].text == "9" * 20_000
    assert personal_data.find_personal_data(empty(frame)).count() == 0


def test_long_contact_lists_are_masked_whole():
    weights = personal_data.trained_weights()
    for before in range(0, 60, 3):  # made-up addresses, at every distance from where a list is cut
        text = "x" * before + " " + "mail ann (at) mail.example.org, " * 40
        found = {text[start:end] for start, _, end in personal_data.find_spans(text, weights)[1]}
        assert found == {"ann (at) mail.example.org"}
        assert len(personal_data.find_spans(text, weights)[1]) == 40


def test_emails_equal_the_plain_pattern():
    rng = random.Random(8)
    for _ in range(500):
        text = "".join(rng.choice("ab.@-+ é") for _ in range(40))
        plain = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [(s, e) for s, kind, e in personal_data.pattern_spans(text) if kind == 0] == plain


def test_page_text(spark):
    page = (
        "<html><head><title>No</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav><div class='sidebar'><p>More</p></div>"
        "<article><h1>Big  day</h1><p>Caf&eacute; &amp; <b>b</b>read<p>one<br>two</article><div id=comments><p>First!</p></div><footer>&copy;</footer>"
    )
    frame = spark.createDataFrame([(1, page, "clash"), (2, None, ""), (3, "", ""), (4, page[: page.index("two")], "")], "page_id bigint, html string, text string")
    got = {r.page_id: r.text for r in page_text.extract_main_text(frame).collect()}
    assert got == {1: "Big day Café & bread one two", 2: "", 3: "", 4: "Big day Café & bread one"}
    for start in ("<head>", "<!doctype html><html><head><meta charset=utf-8>"):
        for inside in ("<body>", "<body><img src=a>", "<div>", ""):
            unclosed = f"{start}<title>No</title><script>1</script> {inside}<article><h1>Big day</h1><p>Some bread</article>"
            assert page_text.main_text(unclosed, page_text.trained_model()) == "Big day Some bread"
    assert [text for _, text in page_text.parse_page("<head><title>No</title>Plain <b>words</b>").texts if text] == ["Plain ", "words"]
    model = page_text.trained_model()
    for labelled in page_text.LABELLED_PAGES:
        parsed = page_text.parse_page(labelled)
        assert ((model.marginals(parsed, page_text.features_of(parsed))[0] > 0.5) == np.array(page_text.labels_of(labelled))).all()


@pytest.mark.parametrize("inside,expected", [
    ("<p>Boats <span class='advert'>Buy boats</span> sail.</p>", "Boats sail."),
    ("<p>Boats <span class=term>and <a class=external href=/x>ships</a></span> sail.</p>", "Boats and ships sail."),
    ("<div class=notice-board><p>On the board.</p></div><section class='social-history'><p>Of towns.</p></section>", "On the board. Of towns."),
    ("<div class=notice><p>We moved.</p></div><p>One.</p><div class='social-links'><p>Follow us</p></div>", "One."),
    ("<p>wo<img src=a>rd<br>two<wbr>fold</p>", "word twofold"),
])
def test_what_belongs_to_an_article(inside, expected):
    page = f"<body><nav><a href=/>Home</a></nav><article><h1>Big day</h1><p>It began.</p>{inside}</article><footer>End</footer></body>"
    assert page_text.main_text(page, page_text.trained_model()) == f"Big day It began. {expected}"


def test_deeply_nested_pages_take_linear_time():
    deep = "<div>" * 30_000 + "<p>Down here" + "</b></div>" * 30_000
    assert len(page_text.parse_page(deep).elements) == 30_002
