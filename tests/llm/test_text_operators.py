"""Operators on documents, against brute force, round trips and held-out rows. All texts are made up for the tests."""

import itertools
import re

import numpy as np
import pytest

from searchlens.llm import license_scan, packing, piece_tokenizer, secret_scan, shingle_join, toxicity

SCHEMA = "doc_id long, text string, secrets string"  # the last column clashes with a result column


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)


def shingle_sets(texts, k):
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    return [{tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set() for w in words]


def brute_components(texts, k, percent):
    sets, label = shingle_sets(texts, k), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, label))]


@pytest.mark.parametrize("rule", [shingle_join.Similarity(4, 85), shingle_join.Similarity(5, 80)])
def test_linked_documents_equal_brute_force(spark, rule):
    random = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "One", "one", "two words", "a b c d", "A b C d"]
    for size in (12, 60, 300):
        base = list(random.choice(vocabulary, size))
        for _ in range(40):  # more copies than a rare shingle may have, edited to lie on both sides of the threshold
            words = list(base)
            for at in random.integers(0, size, random.integers(0, 1 + size // 40)):
                words[at] = "edit" + str(random.integers(1_000))
            texts.append(" ".join(words))
    got = sorted(tuple(r) for r in shingle_join.link_documents(frame(spark, texts), rule).collect())
    assert got == brute_components(texts, rule.words, rule.percent)


def test_chains_across_blocks_are_one_component(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", shingle_join.LEAST_SIZE)  # every document is a block
    texts = []
    for chain in range(12):
        words = [f"c{chain}w{i}" for i in range(100)]
        # The first two are similar to the third only.
        texts += [" ".join(words[:90]), " ".join(words[20:]), " ".join(words[10:95])]
    rule = shingle_join.Similarity(4, 75)
    expected = brute_components(texts, rule.words, rule.percent)
    assert [c for _, _, c in expected] == [i // 3 * 3 for i in range(len(texts))]
    assert sorted(tuple(r) for r in shingle_join.link_documents(frame(spark, texts), rule).collect()) == expected


def test_one_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    kept = shingle_join.keep_one_of_each(frame(spark, [None, text, text + " end", "other words here", None]))
    assert kept.columns == ["doc_id", "text", "secrets"]
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3, 4]


def test_secrets_and_masking(spark):
    key = "Zx9Qw3Er7Ty1Ui5Op0As8Df2Gh6Jk4Lm"
    texts = ["token = 'abcdef123456'", "secret: short", f"see {key} here", "id 123e4567-e89b-12d3-a456-426614174000", None, "", "deadbeefdeadbeef"]
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secret_scan.scan_secrets(frame(spark, texts)).collect()}
    assert found == {0: [("assign", 0, 21)], 1: [], 2: [("entropy", 4, 36)], 3: [], 4: [], 5: [], 6: [("hex", 0, 16)]}
    masked = [r["text"] for r in secret_scan.redact_secrets(frame(spark, texts)).orderBy("doc_id").collect()]
    assert masked[0] == "[secret]'" and masked[2] == "see [secret] here" and masked[4] is None and masked[3] == texts[3]


def test_window_entropy_equals_direct_computation():
    text = "aabbccddeeffgghhabcdefgh12345678"

    def entropy(w):
        shares = [w.count(c) / len(w) for c in set(w)]
        return -sum(p * np.log2(p) for p in shares)

    hits = [i for i in range(len(text) - 7) if entropy(text[i:i + 8]) >= 2.9]
    assert secret_scan.random_stretch(text, 8, 2.9) == (hits[0], hits[-1] + 8)


def test_toxicity_on_held_out_documents(spark):
    random = np.random.default_rng(1)
    plain, rude = [f"word{chr(97 + i)}" for i in range(26)], ["grubnak", "vexlorp", "snidwat"]
    rows = [(i, " ".join([*random.choice(plain, 30), *([rude[i % 3]] if i % 4 == 0 else [])]), i % 4 == 0) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(600, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0, int(y)) for i, _, y in rows[:300]], "doc_id long, low_quality int, toxic int")
    chain = toxicity.train_on_labels(docs, labels, ("low_quality", "toxic"))
    scored = {r["doc_id"]: r["is_toxic"] for r in toxicity.score_toxicity(docs, chain).collect()}
    assert np.mean([scored[i] == y for i, _, y in rows[300:]]) > 0.98 and not scored[600]
    assert toxicity.drop_toxic(docs, chain).count() == sum(not t for t in scored.values())


def test_bucket_boundaries_are_optimal():
    lengths, counts = np.array([8, 16, 24, 40, 64, 96]), np.array([5, 1, 9, 2, 7, 3])

    def padded(ends):
        return sum(c * min(e for e in ends if e >= n) for n, c in zip(lengths, counts))

    best = min(padded((*cut, 96)) for cut in itertools.combinations(lengths[:-1], 2))
    assert padded(packing.best_boundaries(lengths, counts, 3)) == best


def test_batches_hold_their_budget(spark):
    texts = [None, "", *(" ".join(["w"] * n) for n in range(1, 200))]
    docs = frame(spark, texts)
    packed = packing.pack_by_length(docs, packing.token_count(docs["text"]), buckets=4, batch_tokens=400).collect()
    assert len(packed) == len(texts) and all(r["n_tokens"] <= r["bucket_tokens"] for r in packed)
    for _, batch in itertools.groupby(sorted(packed, key=lambda r: r["batch_id"]), key=lambda r: r["batch_id"]):
        batch = list(batch)
        assert len(batch) == 1 or sum(r["bucket_tokens"] for r in batch) <= 400


def test_pieces_equal_the_library_for_a_unigram_model(tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    model.trainer_spec.model_type = 1
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    for piece, score, kind in [("<unk>", 0, 2), ("▁", -4, 1), ("▁a", -3.1, 1), ("a", -3, 1), ("b", -3.3, 1), ("ab", -4.2, 1),
                               ("▁ab", -5.7, 1), ("ba", -5.1, 1), ("bab", -6.05, 1), ("c", -2.5, 1)]:
        model.pieces.add(piece=piece, score=score, type=kind)
    path = tmp_path / "small.model"
    path.write_bytes(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    random = np.random.default_rng(2)
    texts = ["".join(random.choice(list("abc "), n)) for n in range(1, 60)]
    own = piece_tokenizer.PieceEncoder(piece_tokenizer.load_pieces(str(path))).encode(texts)
    assert [list(ids) for ids in own] == library.encode(texts)


def test_pieces_equal_the_library_for_merging_models(tmp_path):
    import os

    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    model.trainer_spec.model_type = 2
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    model.pieces.add(piece="<unk>", score=0, type=2)
    model.pieces.add(piece="cab", score=0, type=4)
    for rank, piece in enumerate(["ab", "▁a", "ba", "▁▁", "abc", "bab", "aba", "▁ab", "bb", "abab", "▁", "a", "b", "c"]):
        model.pieces.add(piece=piece, score=-rank, type=1)
    small = tmp_path / "small.model"
    small.write_bytes(model.SerializeToString())
    random = np.random.default_rng(2)
    texts = ["".join(random.choice(list("abc "), n)) for n in range(1, 200)]
    words = ["Elle", "Elle parle  lentement, naturellement.", "unbelievable\nmisunderstandings 漢字🙂", "x" * 5_000]
    for path, some in [(str(small), texts), (os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), words + texts)]:
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        own = piece_tokenizer.PieceEncoder(piece_tokenizer.load_pieces(path)).encode(some)
        assert [list(ids) for ids in own] == library.encode(some)


def test_pieces_restore_odd_texts(spark):
    import os

    pieces = piece_tokenizer.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["", " ", "  two  spaces ", "▁mark", "line\nbreak\tand 漢字 🙂", "x" * 5_000, None]
    rows = piece_tokenizer.encode_texts(frame(spark, texts), pieces).orderBy("doc_id").collect()
    assert [r["restored"] for r in rows] == [True] * 6 + [None]


def test_license_families(spark):
    model = license_scan.train_model([f"ordinary words number {i} of the text" for i in range(200)])
    texts = ["Intro.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", "A license to kill was released", None, ""]
    rows = license_scan.scan_licenses(frame(spark, texts), model).orderBy("doc_id").collect()
    assert [[(n["paragraph"], n["family"]) for n in r["licenses"]] for r in rows] == [[(1, "mit")], [(0, "apache")], [], [], []]
