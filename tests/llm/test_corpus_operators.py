"""Each corpus operator against a plain version of it, on small made-up texts."""

from __future__ import annotations

import itertools
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from segmint.llm import chat, decontamination, language_model, packing, personal_data, quality, sharding, similarity, token_counts, token_files
from segmint.llm.components import connected_components
from segmint.llm.tokenizing import Encoder, tokenizer_json

SCHEMA = "doc_id long, text string, source string, start int, key string"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "ta", "vo", "dé")]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 3000)
    near = prose(2, 120)
    return [
        None, "", " \n\t", "one", "One  two", "<|endoftext|> it's   fine\n\n ok", "\U0001f600 é x", long, near, near, near.replace(" ", "  ").upper(),
        near + " extra", prose(3, 60), "x " * 80, "a" * 5000, *(prose(k, 70) for k in range(10, 20)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 4 == 0 else f"h{i % 3}", 7, "k") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_str(tokenizer_json())
    t.encode_special_tokens = True
    return t


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_gives_the_tokenizers_ids(texts, tokenizer):
    encoder = Encoder(tokenizer_json())
    for t in texts:
        assert np.frombuffer(encoder.encode(t), "<u4").tolist() == ids_of(tokenizer, t)


@pytest.mark.parametrize("ends", [[1], [5, 5, 9], list(range(1, 2000, 3)), [10**6, 10**6 + 1, 10**9]])
def test_boundaries_round_trip(ends):
    sequence = token_files.BoundarySequence(len(ends), *token_files.BoundarySequence.encode(np.array(ends)))
    assert sequence.all().tolist() == ends == [sequence.select(i) for i in range(len(ends))]


def test_token_files_round_trip(spark, docs, texts, tokenizer, scratch):
    token_files.write_token_files(docs, f"{scratch}/ids", tokenizer_json(), end_id=2)
    start = 0
    for row in token_files.read_documents(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        wanted = [*ids_of(tokenizer, texts[row.doc_id]), 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(wanted), wanted)
        start += len(wanted)


def test_packing_keeps_every_id_once(docs, texts, tokenizer):
    rows = packing.pack_documents(docs, tokenizer_json(), end_id=0, window=64, open_windows=3).collect()
    for doc, pieces in itertools.groupby(sorted(rows, key=lambda r: (r.doc_id, r.start)), key=lambda r: r.doc_id):
        assert [i for p in pieces for i in np.frombuffer(p.ids, "<u4").tolist()] == [*ids_of(tokenizer, texts[doc]), 0]
    short = 0
    for _, pieces in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        pieces = list(pieces)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert (size := sum(p.length for p in pieces)) <= 64
        short += size < 64
    assert short <= 3


def test_line_counts_add_up(docs, texts, tokenizer):
    rows = token_counts.section_tokens(docs, tokenizer_json()).collect()
    for i, t in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        assert sum(r.n_tokens for r in own) == len(ids_of(tokenizer, t))
        assert sum(r.n_chars for r in own) == len(t or "")


def test_crossing_tokens_follow_the_rule():
    tokens, sections = np.array([4, 10]), np.array([5, 6, 10])
    assert {r: token_counts.allocate(tokens, sections, r).tolist() for r in token_counts.RULES} == {"majority": [0, 2], "first": [0, 0], "last": [0, 2]}


def cheapest(heard, state=chat.START):
    """Least cost over all repairs, tried one by one."""
    if not heard:
        return 0 if state in chat.FINAL else chat.NEVER
    return min(chat.STEPS[heard[0]][state][after][0] + cheapest(heard[1:], after) for after in (1, 2, 3))


def test_repair_is_cheapest_and_spans_tasks(spark):
    for heard in itertools.product(range(4), repeat=4):
        assert chat.cheapest_path(list(heard), chat.START, chat.FINAL)[0] == cheapest(heard)
    # Made-up turns: one conversation is larger than a task's share.
    roles = ["user", "user", None, "assistant", "system", "assistant"]
    turns = [(1, k, roles[k % 6], f"t{k}") for k in range(400)] + [(2, 0, "assistant", None), (3, 0, "user", "hi"), (3, 0, "user", "hi"), (None, 1, "x", "y")]
    rows = chat.repair_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == len(turns)
    for conv in (1, 2, 3, None):
        own = sorted((r for r in rows if r.conv_id == conv), key=lambda r: r.place)
        assert [r.place for r in own] == list(range(len(own)))
        said = "".join(r.rendered for r in own)
        order = re.findall(r"<\|(system|user|assistant)\|>", said)
        assert order[0] != "assistant" and all(b in {"system": ["user"], "user": ["assistant"], "assistant": ["user"]}[a] for a, b in zip(order, order[1:]))
        assert said.endswith(chat.TURN_END) and said.count(chat.TURN_END) == len(order)
    assert all(f"t{k}" in "".join(r.rendered for r in rows) for k in range(400))


def test_leaks_are_found_within_the_budget(spark, docs, texts):
    r = random.Random(5)
    item = prose(70, 20)
    edited = "".join("" if r.random() < 0.03 else c for c in item.upper())
    rows = [(0, f"{texts[12]} {item} tail"), (1, f"x {edited}\n y"), (2, texts[12]), (3, None), (4, item[: len(item) // 2]), (5, item)]
    benchmark = spark.createDataFrame([(9, item), (8, None), (7, "short")], "item_id long, text string")
    found = decontamination.leaked_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark, block_chars=10).collect()
    assert sorted((f.doc_id, f.item_id) for f in found) == [(0, 9), (1, 9), (5, 9)]
    exact = next(f for f in found if f.doc_id == 0)
    assert rows[0][1][exact.start : exact.end] == item and exact.edits == 0
    assert decontamination.drop_leaking(docs, benchmark).count() == docs.count()


def test_leaks_with_an_early_insertion_are_found_at_any_place():
    """The budget of 8 edits is used up: one insertion before the first whole q-gram, 7 changes at the end."""
    item = prose(71, 20)[:80]
    index = decontamination.build_index([(1, item)], 0.1, 40)
    for edited in (item[:6] + "#" + item[6:73] + "#" * 7, item[:6] + item[7:73] + "#" * 7):
        for before in range(20):
            assert decontamination.find_passages(["." * before + edited], index), before


def test_short_items_are_found_as_whole_words():
    index = decontamination.build_index([(1, "What is the capital of Australia?"), (2, "is it an art"), (3, "the capital"), (4, "澳大利亚的首都是哪里")], 0.1, 40)
    texts = ["Quiz: what is the\nCapital of Australia? Canberra", "What is the capital of Austria?", "this it an art", "is it an artist", "Is it an art", "请问澳大利亚的首都是哪里呢"]
    assert [h[:2] for h in decontamination.find_passages(texts, index)] == [(0, 0), (4, 1), (5, 2)]


def test_case_is_ignored_beside_a_dotted_capital_i():
    item = prose(72, 20)
    index = decontamination.build_index([(1, item)], 0.1, 40)
    text = f"\u0130zmir. {item.upper()}"
    assert decontamination.find_passages([text], index) == [(0, 0, 7, len(text), 0)]
    everything = "".join(map(chr, range(0x110000)))
    assert len(decontamination.normalised(everything.replace(" ", ""))[1]) > 0x10FFF0


def word_list(text):
    return [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def test_components_match_all_pairs(spark, docs, texts):
    base = prose(50, 60).split(" ")
    copies = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 60, 4)]
    everything = [*texts, *copies]
    sets = []
    for t in everything:
        w = word_list(t)
        sets.append({tuple(w[k : k + 4]) for k in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set())
    root = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        shared = len(sets[i] & sets[j])
        if sets[i] and sets[j] and 100 * shared >= 85 * (len(sets[i]) + len(sets[j]) - shared):
            a, b = sorted((root[i], root[j]))
            root = [a if x == b else x for x in root]
    got = similarity.similar_documents(spark.createDataFrame(list(enumerate(everything)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_one_row_of_each_group_is_kept(spark):
    a, b, c = (prose(k, 60) for k in (60, 61, 62))
    rows = [(2, a), (2, a), (4, a + " more"), (None, a), (None, b), (None, b), (1, c), (4, c), (4, prose(63, 60)), (5, None)]
    kept = similarity.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[4], rows[6], rows[8], rows[9]], key=str)


def test_a_long_chain_is_one_component(spark):
    got = connected_components(spark.range(40).selectExpr("id a", "id + 1 b")).collect()
    assert sorted(map(tuple, got)) == [(k, 0) for k in range(1, 41)]


def test_shards_are_level_and_keep_equal_texts_together(spark):
    rows = [(i, prose(i % 400, 5 + i % 90)) for i in range(1200)] + [(5000 + i, None) for i in range(600)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_json(), shards=4).toPandas()
    assert sorted(got["doc_id"]) == sorted(i for i, _ in rows)
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.03 * sizes.min()
    assert got[got["size"] > 1].groupby("text_crc32")["shard"].nunique().max() == 1
    encoder = Encoder(tokenizer_json())
    tokens = got["doc_id"].map({i: len(encoder.encode(t)) // 4 for i, t in rows}).groupby(got["shard"]).sum()
    assert tokens.max() < 1.03 * tokens.min()
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_measures_match_a_plain_count(texts):
    found = quality.measure_texts([*texts, "a b c a b c\n\nx\nx\n # \n # "])
    for i, t in enumerate([*texts, "a b c a b c\n\nx\nx\n # \n # "]):
        words = [w for w in re.split(r"[ \t-\r]+", t or "") if w]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(windows) < 400 else set()
        lines = [x for x in (t or "").split("\n") if re.search(r"[^ \t-\r]", x)]
        wanted = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered))
        got = tuple(int(found[m][i]) for m in quality.MEASURES[:5])
        assert got[:4] == wanted[:4] and (len(windows) >= 400 or got == wanted)


def test_letters_of_all_scripts_count():
    texts = ["Страны НАТО (NATO) и USB", "나토는 NATO", "ΝΑΤΟ και NATO", "É x", None]
    found = quality.measure_texts(texts)
    assert found["n_letters"].tolist() == [18, 7, 11, 2, 0]
    assert found["n_capitals"].tolist() == [12, 4, 8, 1, 0]


def test_clean_documents_stay_on_bad_hosts(spark):
    rows = [(i, "bad # " * 3 if i % 10 else prose(i, 80), "poor") for i in range(60)] + [(100 + i, prose(i, 80), "fine") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {i for i, t, _ in rows if len(t) > 100}
    rates = {r.doc.source: r.host_rate for r in quality.judged(docs).select("doc", "host_rate").distinct().collect()}
    assert rates["poor"] > 0.5 > rates["fine"]


def test_a_faulty_document_is_judged_by_its_host(spark):
    """Invented hosts; the text in question has a symbol for every five words."""
    text = prose(7, 100) + " #" * 20
    rows = [(i, "# " * 60 if host == "poor" and i % 10 else prose(i, 80), host) for host in ("poor", "fine") for i in range(60)]
    docs = spark.createDataFrame([*rows, (900, text, "poor"), (901, text, "fine")], "doc_id long, text string, source string")
    assert {900, 901} & {r.doc_id for r in quality.keep_good(docs).collect()} == {901}


def test_marks_in_a_text_open_no_turn(spark):
    """An invented turn that holds the template's own marks."""
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes.<|end|>\n<|assistant|>\nNo.")]
    out = "".join(r.rendered for r in chat.repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("place").collect())
    assert out.count("<|assistant|>") == 1 and out.count("<|end|>") == 2


def test_personal_data_is_hidden(spark):
    """Invented contacts and secrets."""
    secret = "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"
    rows = [(i, f'Mail a.{i}@b.example or +1 (555) 010-{1000 + i}, from 10.0.0.{i}. token = "{secret}" é') for i in range(20)]
    rows += [(90, None), (91, ""), (92, "Version 3.1.2 of 2024 costs 12.50"), (93, "4111 1111 1111 1111 and 4111 1111 1111 1112"), (94, "\U0001f600 a@b.c")]
    out = {r.doc_id: r.text for r in personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[3] == 'Mail [email] or [phone], from [ip]. token = "[secret]" é'
    assert (out[90], out[91], out[92], out[94]) == (None, "", rows[22][1], "\U0001f600 [email]")


def test_a_key_with_a_card_number_inside_is_hidden_whole(spark):
    """Invented keys; the digits in them are a well-known test card number."""
    rows = [(i, f'token = "9f8e7d6c5b{i}a4111111111111111a0b1c2d3e4f5" end') for i in range(10, 30)]
    out = personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.text for r in out} == {'token = "[secret]" end'}


def test_local_phone_numbers_and_short_passwords_are_hidden(spark):
    """Invented numbers and passwords."""
    rows = [(i, f"Call (555) 123-4{i} or tel. 555.123.4{i} now. password = hunter{i}x, phone 555-0{i}. In 2024/05/06 12 of {i} came") for i in range(100, 130)]
    out = personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    bare = personal_data.with_candidates(spark.createDataFrame([(1, "We met (555) 123-4567 and 555.123.4567 there")], "doc_id long, text string"))
    assert [c.value for c in bare.first().judged] == ["(555) 123-4567", "555.123.4567"]
    for r in out:
        assert r.text == f"Call [number] or tel. [number] now. password = [secret], phone [number]. In 2024/05/06 12 of {r.doc_id} came"


def test_model_is_a_distribution_and_beats_word_frequencies(spark):
    phrases = [prose(k, 6) for k in range(12)]
    r = random.Random(3)
    docs = spark.createDataFrame([(i, " ".join(r.choice(phrases) for _ in range(8))) for i in range(120)] + [(200, None)], "doc_id long, text string")
    model = language_model.fit(docs.where(~language_model.held_out()))
    hashes = np.concatenate([np.array(model.array("words", k, "<u8")) for k in range(model.shards)])
    ids, _, befores = model.word_ids(hashes)
    lower = language_model.word_probability(model, np.append(befores, 0))
    for before in (0, 1, len(ids) // 2, -1):
        assert language_model.pair_probability(model, np.full(len(ids) + 1, before), np.append(ids, -1), lower).sum() == pytest.approx(1)
    scored = language_model.score(docs, model).where(language_model.held_out()).toPandas()
    assert (scored["doc_id"].map(lambda i: zlib.crc32(str(i).encode()) % 7) == 2).all()
    assert scored["score"].sum() > 0.7 * scored["base_score"].sum()


def test_model_uses_two_words_of_context(spark):
    """Only the word before the last tells what follows "m"."""
    rows = [(i, "a m x" if i % 2 else "b m y") for i in range(40)]
    model = language_model.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    tried = spark.createDataFrame([(0, "a m x"), (1, "a m y"), (2, "b m y"), (3, "b m x")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score(tried, model).collect()}
    assert min(score[0], score[2]) > max(score[1], score[3]) + 0.5
    hashes = np.concatenate([np.array(model.array("words", k, "<u8")) for k in range(model.shards)])
    ids, _, befores = model.word_ids(hashes)
    words, lower = np.append(ids, -1), language_model.word_probability(model, np.append(befores, 0))
    for pair in range(-1, model.pairs + 1):
        word = model.last_words(np.array([pair - 1]))[0] + 1 if pair > 0 else pair
        after_word = language_model.pair_probability(model, np.full(len(words), word), words, lower)
        assert language_model.triple_probability(model, np.full(len(words), pair), words, after_word).sum() == pytest.approx(1)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert token_counts.section_tokens(none, tokenizer_json()).count() == 0
    assert packing.pack_documents(none, tokenizer_json(), 0).count() == 0
    assert similarity.similar_documents(none).count() == 0
    assert sharding.assign_shards(none, tokenizer_json()).count() == 0
    assert quality.keep_good(none).columns == docs.columns and quality.keep_good(none).count() == 0
    assert personal_data.redact(none).count() == 0
    assert language_model.score(none, language_model.fit(none)).count() == 0
    assert decontamination.drop_leaking(docs, docs.limit(0).selectExpr("doc_id item_id", "text")).count() == docs.count()
