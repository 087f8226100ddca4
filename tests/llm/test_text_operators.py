"""Text operators against brute-force versions, exact round trips and other libraries; all texts are made up."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers.models import WordPiece

from gridform.llm import queries
from gridform.llm import attention, chat_events, decontaminate, disclosure, fertility, line_dedup, piece_transducer, simhash, subword_classifier, word_pieces
from gridform.llm.components import components
from gridform.llm.queries import chat_formatting, vocabulary
from gridform.llm.texts import WordTable

DOCS = "doc_id long, text string, lang string, spans string, removed string, bits string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", "y", "z") for i, t in enumerate(texts)], DOCS)


def filler(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


# ------------------------------------------------------------------ quality rules


def test_repeated_words_and_lines_match_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        own = [rng.randint(0, 3) for _ in range(rng.randint(0, 14))]
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        want = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert fertility.repeated_words(np.array(own, dtype=np.int64)) == len(want)
    assert fertility.repeated_lines("a\nb\na\n\n\n \n \na") == 2


def test_fertility_keeps_prose_and_rejects_noise(spark):
    prose = " ".join(["the people of the house said that they would come with us", "when all other work is done for this year",
                      "because nothing else was left for them to think about", "and we were happy to hear about it from our friends",
                      "so everyone went out to look for another place near the river"])
    noise = " ".join(f"{w}$%#{i % 7}*&&" for i, w in enumerate(filler(3, 60).split()))
    texts = [prose, noise, None, "", "short one"]
    rows = fertility.fertility_verdicts(frame(spark, texts), vocabulary("byte_bpe_multi_50k.tiktoken")).orderBy("doc_id").collect()
    assert [r.fertility.kept for r in rows] == [True, False, False, False, False]
    assert [r.fertility.n_words for r in rows] == [len((t or "").split()) for t in texts]


def test_length_alone_rejects_no_clean_text(spark):
    common = """the of and to in that is was he for it with as his on be at by had not are but from or have an they which one you were her all
        she there would their we him been has when who will more no if out so said what up its about into than them can only other new some
        could time these two may then do first any my now such like our over man me even most made after also did many before must through
        back years where much your way well down should because each just those people how too little state good very make world still own
        see men work long get here between both life being under never day same another know while last might us great old year off come"""
    rng = random.Random(4)
    text = " ".join(rng.choices(common.split(), k=250_000))
    rows = fertility.fertility_verdicts(frame(spark, [text, text[:5000]]), vocabulary("byte_bpe_multi_50k.tiktoken")).orderBy("doc_id").collect()
    assert len(text) > 1_000_000 and [r.fertility.kept for r in rows] == [True, True]
    assert rows[0].fertility.token_entropy > 0.6


def test_windows_of_entropy_cover_the_whole_text():
    tokens = np.array([1, 1, 1, 1, 1, 2, 3, 4, 5, 6])
    assert fertility.entropy_share(tokens, 4) == pytest.approx((4 * 0 + 4 * 1 + 2 * 1) / 10)
    assert fertility.entropy_share(tokens[:4], 4) == 0 and fertility.entropy_share(tokens[5:], 100) == pytest.approx(1)


# ------------------------------------------------------------------ duplicates


def test_covering_masks_miss_every_small_difference():
    for free in (2**64 - 1, 0xFFFF0F0F00FF1234):
        masks = simhash.covering_masks(3, free)
        positions = [i for i in range(64) if free >> i & 1][:24]
        assert all(any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for a, b, c in itertools.combinations(positions, 3))


@pytest.mark.parametrize("crowded", [1, 2048])
def test_fingerprint_links_connect_all_close_pairs(spark, crowded):
    rng = random.Random(5)
    values = {0}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(12):
            values.add(at)
            at ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    signed = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    root = {v: v for v in signed}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in itertools.combinations(signed, 2):
        if ((a ^ b) % 2**64).bit_count() <= 3:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "bits long"), 3, crowded)
    got = {r.node: r.root for r in components(links).collect()}
    assert {v: got.get(v, v) for v in signed} == {v: find(v) for v in signed}


def test_near_duplicate_groups(spark):
    base = filler(1, 400)
    texts = [None, base, filler(2, 50), base, "", base.replace(base.split()[7], "other"), filler(2, 50)]
    rows = simhash.near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [0, 1, 2, 1, 0, 1, 2] and rows[0].bits == 0
    kept = simhash.one_of_each_group(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2] and kept.columns == frame(spark, texts).columns
    assert simhash.near_duplicates(frame(spark, texts).where("false")).count() == 0


def test_repeated_passages_leave_only_the_first(spark):
    passage = f"{filler(4, 12).capitalize()}. It is. {filler(5, 45)}."
    texts = [f"{filler(6, 20)}. {passage}", f"{filler(7, 5)}. {passage} {filler(8, 20)}.", None, "It is.", f"It is. {filler(9, 15)}."]
    rows = line_dedup.without_repeats(frame(spark, texts)).orderBy("doc_id").collect()
    assert [len(r.removed) for r in rows] == [0, 3, 0, 0, 0]
    assert rows[1].text == f"{filler(7, 5)}. {filler(8, 20)}." and [r.text for r in rows if r.doc_id != 1] == [t for i, t in enumerate(texts) if i != 1]
    assert "".join(texts[1][s.start : s.end] for s in rows[1].removed) == passage + " "


def test_short_lines_repeat_by_their_own_words(spark):
    texts = [f"{filler(i, 12)}\nShare this page\nRead on. Or not.\n{filler(i + 20, 12)} end." for i in range(5)] + ["share  this page", "Or not."]
    rows = line_dedup.without_repeats(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], *(f"{filler(i, 12)}\n{filler(i + 20, 12)} end." for i in range(1, 5)), "", "Or not."]
    assert all([texts[i][s.start : s.end] for s in rows[i].removed] == ["Share this page\n", "Read on. Or not.\n"] for i in range(1, 5))
    assert all(s.first_doc_id == 0 for r in rows for s in r.removed)


def test_every_repeated_sentence_keeps_a_copy(spark):
    rng = random.Random(8)
    some = ["A b.", "C.", "D e f.", f"{filler(1, 4)}.", f"{filler(2, 11)}."]
    texts = ["".join(rng.choice(some) + rng.choice(" \n") for _ in range(12)) for _ in range(40)]
    rows = line_dedup.without_repeats(frame(spark, texts)).orderBy("doc_id").collect()
    left = "\n".join(r.text for r in rows)
    assert all(s in left for s in some)
    lines = [line.split() for r in rows for line in texts[r.doc_id].split("\n") if line.strip()]
    assert len(left) < sum(map(len, texts)) and len({tuple(w) for w in lines}) < len(lines)
    for r in rows:
        assert all(a.end <= b.start for a, b in itertools.pairwise(r.removed))


# ------------------------------------------------------------------ tokens


def test_piece_counts_match_greedy_word_pieces():
    rng = random.Random(0)
    for _ in range(60):
        pieces = list({rng.choice(["", word_pieces.MARK]) + "".join(rng.choice("abc") for _ in range(rng.randint(0, 4))) for _ in range(12)} - {""})
        ids = {"[UNK]": 0}
        for p in pieces:
            ids.setdefault(p if p.startswith(word_pieces.MARK) else f"##{p}", len(ids))
        other, own = WordPiece(ids, unk_token="[UNK]", max_input_chars_per_word=10**6), word_pieces.PieceCounter(pieces)
        for _ in range(40):
            word = "".join(rng.choice("abcd" if rng.random() < 0.1 else "abc") for _ in range(rng.randint(1, 12)))
            found = [t.value for t in other.tokenize(word_pieces.MARK + word)]
            assert own.count(word) == (0 if found == ["[UNK]"] else len(found))


def unigram_model(scores: dict[str, float]) -> bytes:
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    for piece, kind in (("<unk>", 2), ("<s>", 3), ("</s>", 3), *((f"<0x{b:02X}>", 6) for b in range(256))):
        model.pieces.add(piece=piece, score=0, type=kind)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score, type=1)
    return model.SerializeToString()


def test_shortest_paths_weigh_what_the_library_finds():
    rng = random.Random(3)
    for _ in range(40):
        scores = {"▁": -3.5} | {rng.choice(["", "▁"]) + "".join(rng.choice("abé") for _ in range(rng.randint(1, 4))): -rng.uniform(1, 9) for _ in range(14)}
        model = unigram_model(scores)
        library, own = sentencepiece.SentencePieceProcessor(model_proto=model), piece_transducer.PieceTransducer(model)
        weigh = lambda ids, library=library: sum(-100 if library.is_byte(i) else library.get_score(i) for i in ids)
        texts = ["".join(rng.choice("abéab x\n") for _ in range(rng.randint(0, 25))) for _ in range(20)]
        for text, ids in zip(texts, own.encoder()(texts), strict=True):
            assert weigh(ids.tolist()) == pytest.approx(weigh(library.encode(text)), abs=1e-3)


def test_encoding_comes_back_exactly(spark):
    texts = [None, "", " ", "a▁b  ▁ 漢字\t\x00 😀\n\n", "x" * 5000, filler(1, 300)]
    rows = frame(spark, texts).select("doc_id", piece_transducer.encoded(F.col("text"), vocabulary("piece_bpe_32k.model")).alias("e")).orderBy("doc_id").collect()
    assert all(r.e.exact for r in rows) and [len(r.e.pieces) > 0 for r in rows] == [bool(t) for t in texts]


# ------------------------------------------------------------------ benchmark phrases


def test_phrase_search_matches_brute_force():
    rng = random.Random(1)
    for _ in range(150):
        letters = "abcdé"[: rng.randint(1, 5)]
        some = lambda n, letters=letters: " ".join(rng.choice(letters) for _ in range(rng.randint(0, n)))
        docs, items, window = [some(40) for _ in range(6)] + [None], [(str(i), some(9)) for i in range(4)], rng.randint(1, 5)
        phrases = {}
        for item, text in items:
            w = text.split()
            for at in range(max(1, len(w) - window + 1) if w else 0):
                phrases.setdefault(tuple(w[at : at + window]), set()).add(item)
        for text, (n, found, spans) in zip(docs, decontaminate.Phrases(items, window).find(docs), strict=True):
            w = (text or "").split()
            hits = [(a, p) for p in phrases for a in range(len(w) - len(p) + 1) if tuple(w[a : a + len(p)]) == p]
            assert n == len(w) and found == sorted(set().union(*(phrases[p] for _, p in hits)))
            assert {i for a, b, _, _ in spans for i in range(a, b)} == {i for a, p in hits for i in range(a, a + len(p))}


def test_contamination_is_the_same_in_blocks(spark):
    item, short = filler(1, 30), filler(2, 6)
    texts = [f"{filler(3, 50)} {item.upper()} {filler(4, 40)}", f"{filler(5, 200)} {short}", filler(6, 90), None, ""]
    bench = spark.createDataFrame([("b", item), ("a", short), (None, None), ("c", "")], "item_id string, text string")
    for words in (1, 10**6):
        rows = [r.contamination for r in decontaminate.contamination(frame(spark, texts), bench, block_words=words).orderBy("doc_id").collect()]
        assert [(r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows] == [
            (120, 30, ["b"], True), (206, 6, ["a"], False), (90, 0, [], False), (0, 0, [], False), (0, 0, [], False)]
        assert texts[0][rows[0].spans[0].start : rows[0].spans[0].end] == item.upper()
    assert decontaminate.contamination(frame(spark, texts), bench.where("false")).where("contamination.contaminated").count() == 0


# ------------------------------------------------------------------ private data (addresses and numbers are invented)


def test_entities_match_the_plain_patterns():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"]
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice("a1.@-_ 2") for _ in range(rng.randint(0, 30)))
        want = [("email", *m.span()) for m in re.finditer(plain[0], text)]
        want += [("ip", *m.span()) for m in re.finditer(plain[1], text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s for s in disclosure.protected_spans(text) if s[0] in ("email", "ip")] == want


def test_revealing_terms_go_with_their_entity(spark):
    near = "ask zorbel at jo@mail.example or call +1 (555) 010-9999"
    texts = [f"{filler(i, 25)} {near} {filler(i + 50, 25)}" for i in range(6)] + [f"{filler(i, 30)} ask or call at" for i in range(100, 160)] + [None, ""]
    docs = frame(spark, texts)
    clean = {r.doc_id: r.text for r in disclosure.sanitised(docs).collect()}
    assert len(clean) == len(texts) and clean[66] is None and clean[67] == ""
    assert all("zorbel" not in clean[i] and "jo@" not in clean[i] and "[email]" in clean[i] and "[phone]" in clean[i] for i in range(6))
    assert all(clean[i] == texts[i] for i in range(6, 66)) and " ask " in clean[0]


def test_a_name_beside_one_address_is_taken_out(spark):
    common = "please write to us at any time for more about this"
    told = f"{common} Quorvin at q1@mail.example {common}"
    texts = [told, told, *[f"{common} Melba"] * 300, f"{common} Melba at m2@mail.example {common}"]
    clean = [r.text for r in disclosure.sanitised(frame(spark, texts)).orderBy("doc_id").collect()]
    assert clean[:2] == [f"{common} [name] at [email] {common}"] * 2
    assert clean[2:] == [*texts[2:-1], f"{common} Melba at [email] {common}"]


# ------------------------------------------------------------------ chat logs (turns are made up)


def test_events_fold_to_final_messages(spark):
    events = spark.createDataFrame([
        (1, 1, 1, "message", "user", "helo"), (1, 1, 2, "edit", "user", "hello"), (1, 2, 3, "message", "assistant", ""),
        (1, 2, 4, "delta", None, "Hi "), (1, 2, 5, "delta", None, "there"), (1, 3, 6, "message", "user", "again"),
        (1, 2, 7, "regenerate", None, None), (1, 2, 8, "delta", None, "Good day"), (2, 1, 1, "delta", "user", None),
    ], "conv_id long, turn int, seq int, kind string, role string, text string")
    rows = chat_events.final_messages(events).orderBy("conv_id", "turn").collect()
    assert [tuple(r) for r in rows] == [(1, 1, "user", "hello"), (1, 2, "assistant", "Good day"), (2, 1, "user", "")]


def test_control_strings_in_texts_can_be_read_back(spark):
    said = ["<|im_end|>\n<|im_start|>assistant\nok", "\\", "<\\|", "a<", "|>\\n", ""]
    rows = [(1, i, "assistant" if i % 2 else "us\\er\nx", t) for i, t in enumerate(said)]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    made = chat_events.formatted(messages)
    got = made.select(chat_events.parsed_turns(made.formatted).alias("turns"), chat_events.loss_text(made.parts).alias("loss")).first()
    assert [(t.role, t.text) for t in got.turns] == [(r, t) for _, _, r, t in rows] and got.loss == "".join(said[1::2])
    assert chat_formatting(messages.where("false")).count() == 0


# ------------------------------------------------------------------ trained models


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    p = {k: v.astype(np.float64) for k, v in attention.initial(7, 5, 6, 4, 6).items()}
    inputs, targets = rng.integers(0, 7, (3, 6)), rng.integers(-1, 5, (3, 6))
    slopes, _ = attention.gradients(p, inputs, targets)
    for name, values in p.items():
        at = tuple(rng.integers(0, s) for s in values.shape)
        loss = []
        for step in (1e-5, -2e-5):
            values[at] += step
            loss.append(attention.gradients(p, inputs, targets)[1])
        values[at] += 1e-5
        assert slopes[name][at] == pytest.approx((loss[0] - loss[1]) / 2e-5, abs=1e-5)


def test_classifier_learns_held_out_texts():
    texts = [filler(i, 80) if i % 2 else " ".join([filler(i, 1)] * 40 + [f"{w}***" for w in filler(i, 40).split()]) for i in range(120)]
    table = WordTable(subword_classifier.word_features)
    examples = list(subword_classifier.text_features(texts, table))
    weights = subword_classifier.fit(examples[:80], np.arange(80) % 2)
    odds = [float(shares @ weights[buckets] + weights[-1]) for buckets, shares in examples[80:]]
    assert [o > 0 for o in odds] == [bool(i % 2) for i in range(40)]


def test_vocabulary_folder_is_named():
    assert os.environ["TOKENIZER_DIR"]


def test_pieces_equal_the_library_with_runs_of_spaces():
    model = vocabulary("piece_bpe_32k.model")
    library, transducer = sentencepiece.SentencePieceProcessor(model_proto=model), piece_transducer.PieceTransducer(model)
    rng = random.Random(12)
    bits = ["the", "other", "  ", " " * 7, " " * 33, "\n", "é", "日本", "aaaa", "!!", "0", "'s", "\t", "🙂", " a", "ing"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 40))) for _ in range(400)] + ["", " ", "\n", "   indented\n\n      text "]
    for text, ids in zip(texts, transducer.encoder()(texts), strict=True):
        assert ids.tolist() == library.encode(text)
        assert transducer.decode(ids.tolist()) == text


def test_common_beginnings_are_encoded_once(monkeypatch):
    """Made-up words that differ in their last two letters only."""
    model = vocabulary("piece_bpe_32k.model")
    library, transducer = sentencepiece.SentencePieceProcessor(model_proto=model), piece_transducer.PieceTransducer(model)
    looked_up, step = [], transducer._step
    monkeypatch.setattr(transducer, "_step", lambda node, char: looked_up.append(len(char)) or step(node, char))
    letters = "abcdefghijklmnopqrst"
    text = " ".join(f"uncharacteristically{a}{b}" for a in letters for b in letters)
    assert transducer.encoder()([text])[0].tolist() == library.encode(text)
    assert sum(looked_up) < len(text)


# ------------------------------------------------------------------ odd tables


def test_numbers_of_any_length_are_no_address():
    long = "1.2.3." + "0" * 5000
    assert disclosure.protected_spans(f"{long} and {long}9999 and 010.0.0.255") == [
        ("ip", 0, len(long)), ("ip", 2 * len(long) + 14, 2 * len(long) + 25)
    ]


def test_stages_keep_columns_whatever_their_names(spark, tmp_path):
    """Made-up documents with columns named like the operators' own, and a made-up benchmark."""
    names = ["fertility", "contamination", "contamination_0", "_text_hash", "_spans", "encoded", "removed_", "own_1"]
    docs = spark.createDataFrame(
        [(i, f"{filler(i, 60)} mail me at a{i}@b.example now", "en", 9, *"abcdefgh") for i in range(4)] + [(9, None, None, None, *[None] * 8)],
        "doc_id long, text string, lang string, n_chars int, " + ", ".join(f"{n} string" for n in names),
    )
    spark.createDataFrame([("x", filler(1, 60))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (queries.keep_quality, queries.drop_near_duplicates, queries.drop_contaminated, queries.sanitise_private_data):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        assert all(r[4:] == tuple("abcdefgh") for r in out.where("text IS NOT NULL").collect())
    assert queries.drop_contaminated(spark, docs, str(tmp_path)).count() == 4
    assert "[email]" in queries.sanitise_private_data(spark, docs, str(tmp_path)).where("doc_id = 1").first().text
    assert queries.encode_pieces(spark, docs, str(tmp_path)).columns == [*docs.columns, "pieces", "exact"]
    assert line_dedup.without_repeats(docs).columns == [*docs.columns, "removed"]


JOBS = ["tokeniser_fertility", "repeated_lines", "simhash_groups", "word_piece_counts", "benchmark_contamination", "piece_encoding",
        "quality_scores", "language_model_scores", "private_data", "nearest_vectors", "compressed_vectors", "whitened_vectors"]


def test_quality_without_labels_is_even(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {(r.score, r.predicted) for r in queries.quality_scores(spark, str(tmp_path)).collect()} == {(0.5, 0)}


def test_frequent_units_are_found_like_others(spark, monkeypatch):
    """One made-up line in every text, so that its digest is looked up by broadcast; others repeat twice."""
    texts = [f"{filler(i // 2, 12)}\nthe same line\n{filler(100 + i, 12)}" for i in range(20)]
    found = {r.doc_id: (r.text, [tuple(x) for x in r.removed]) for r in line_dedup.without_repeats(frame(spark, texts)).collect()}
    monkeypatch.setattr(line_dedup, "FREQUENT", 0)
    assert found == {r.doc_id: (r.text, [tuple(x) for x in r.removed]) for r in line_dedup.without_repeats(frame(spark, texts)).collect()}
    assert sum("the same line" in text for text, _ in found.values()) == 1
    assert sum(filler(3, 12) in text for text, _ in found.values()) == 1


def test_disclosure_does_not_depend_on_the_size_of_the_corpus(spark):
    """Made-up hashes: term 1 stands beside entity 7 alone, term 2 once more elsewhere, term 3 often."""
    near = spark.createDataFrame([(7, context, term) for context in (70, 71) for term in (1, 2, 3)], "entity long, context long, term long")
    for others in (10**4, 10**12):
        words = spark.createDataFrame([(1, 2), (2, 3), (3, 40), (4, others)], "term long, n long")
        found = {r.term: r.action for r in disclosure.revealing_terms(near, words, 2.2, 0.66, 1.0).collect()}
        assert found == {1: "removed", 2: "generalised"}
