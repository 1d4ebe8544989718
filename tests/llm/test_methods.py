"""Each method against a plain version of it, on small texts with odd characters."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from cohortrank.llm import backoff, bpe, language_id, multiset_hash, quality, secret_scan, simhash, url_rules, winnowing

LOWER = {c: c + 32 for c in range(65, 91)}


def texts(n, letters, longest=60, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def strings(rows):
    return pa.array(rows, pa.large_string())


def test_bpe_equals_the_tokenizers_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), bpe.Encoder(bpe.WordBpe(path))
    rows = texts(3000, "aabbhé ΣİK12½'sS<|>endoftext\n\x85\x1c\u200b\u0301漢🙂_-…") + [
        "<|endoftext|>a<|startoftext|>", "aaaaaaaaa aaaa", "hahahahahaha " * 400, ""]
    want = library.encode_batch(rows, add_special_tokens=False)
    for (ids, back), w in zip(encoder.encode(rows, True), want):
        assert ids.tolist() == w.ids and back == library.decode(w.ids, skip_special_tokens=False)


@pytest.mark.parametrize("words", [["a", "B"], ["a", "b", "É", "漢", "Zz9"]])
def test_every_shared_window_is_found(words):
    word, rng = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), random.Random(3)

    def some(n, longest):
        return ["".join(rng.choice(words) + rng.choice([" ", ", ", "\n"]) for _ in range(rng.randint(0, longest))) for _ in range(n)]

    for _ in range(25):
        docs, items = some(20, 60), some(6, 30)
        windows = {}
        for k, item in enumerate(items):
            x = word.findall(item.translate(LOWER))
            n = min(winnowing.WINDOW, len(x))
            for i in range(len(x) - n + 1 if n else 0):
                windows.setdefault(tuple(x[i:i + n]), set()).add(k)
        n_words, hits, found = winnowing.mark(strings(docs), winnowing.windows_of(items))
        for i, doc in enumerate(docs):
            x, hit, own = word.findall(doc.translate(LOWER)), set(), set()
            for n in {len(w) for w in windows}:
                for at in range(len(x) - n + 1):
                    if here := windows.get(tuple(x[at:at + n])):
                        hit, own = hit | {*range(at, at + n)}, own | here
            assert (n_words[i], hits[i].tolist(), found[i].tolist()) == (len(x), sorted(hit), sorted(own))


def test_simhash_is_the_majority_of_shingle_hashes():
    rows = texts(400, "aB é\t\x0b\x1c", 40) + ["", " \n", "one", "one two"]
    for text, got in zip(rows, simhash.simhash(strings(rows)).tolist()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        assert got == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_add_up_in_any_order():
    rng = random.Random(5)
    for _ in range(100):
        parts = texts(rng.randint(2, 6), "ab é\t", 25, rng.random())
        whole, mixed = multiset_hash.vectors(["\n".join(parts)]), multiset_hash.vectors(["\n".join(rng.sample(parts, len(parts)))])
        each = multiset_hash.vectors(parts, parts=True)
        assert all((a == b).all() and (a[0] == c.sum(axis=0, dtype=c.dtype)).all() for a, b, c in zip(whole, mixed, each))
    words = [f"word{i}" for i in range(400)]
    base = multiset_hash.vectors([" ".join(words)])
    near, far = multiset_hash.vectors([" ".join(words[:300] + texts(100, "xyz", 9))]), multiset_hash.vectors([" ".join(texts(300, "uvw", 9))])
    assert multiset_hash.likeness(base, base)[0] == 1 and multiset_hash.likeness(base, near)[0] > 0.4 > 0.3 > multiset_hash.likeness(base, far)[0]


def test_likeness_of_texts_that_repeat_a_gram_very_often():
    long, shorter = (multiset_hash.vectors(["word " * n]) for n in (45_000, 30_000))
    assert multiset_hash.likeness(long, shorter)[0] > 0.9


def plain_sums(word, chance):
    """Probability of all segmentations up to each place of a word, by definition."""
    total = [np.ones(2)]
    for end in range(1, len(word) + 1):
        total.append(sum(total[at] * chance[word[at:end]] for at in range(end) if word[at:end] in chance))
    return total


@pytest.mark.parametrize("block", [language_id.BLOCK_BYTES, 8])
def test_forward_pass_sums_all_segmentations(monkeypatch, block):
    monkeypatch.setattr(language_id, "BLOCK_BYTES", block)
    longer = {b"ab", b" a", b"aba", b"bababababab", "漢字".encode(), "字漢字".encode(), "é漢".encode()[1:4]}
    pieces = language_id.Pieces(longer | {bytes([i]) for i in range(256)})
    rng = np.random.default_rng(1)
    chance = {p: 0.1 + rng.random(2) for p in sorted(longer | {bytes([i]) for i in range(256)})}
    models = language_id.PieceModels(pieces, ["x", "y"], np.log([chance[p] for p in sorted(chance)]))
    rows = ["ab aba b", "ABBA abab", "ab" * 30, "漢字" * 12 + "é漢字漢", "", "1 2", *texts(50, "ab漢字é ")]
    _, data, starts, ends, row, owner = language_id.distinct_words(strings(rows))
    words = [b" " + data[i:j].tobytes() for i, j in zip(starts, ends)]
    assert [[words[r][1:].decode() for r in row[owner == i]] for i in range(len(rows))] == [re.findall(r"[a-z\x80-\uffff]+", t.lower()) for t in rows]
    assert np.allclose(models.score(data, starts, ends), [np.log(plain_sums(w, chance)[-1]) for w in words])


def test_expected_uses_of_pieces():
    longer = {b"ab", b" a", b"aba"}
    pieces = language_id.Pieces(longer | {bytes([i]) for i in range(256)})
    chance = {p: np.array([0.1 + len(p) / 10, 0.5 / len(p)]) for p in sorted(longer | {bytes([i]) for i in range(256)})}
    words, weight = [b" abab", b" ba"], np.array([[1.0, 2.0], [3.0, 0.0]])
    want = {p: np.zeros(2) for p in chance}

    def cuts(word):
        return [[]] if not word else [[word[:n], *rest] for n in range(1, len(word) + 1) if word[:n] in chance for rest in cuts(word[n:])]

    for word, w in zip(words, weight):
        likely = [np.prod([chance[p] for p in cut], axis=0) for cut in cuts(word)]
        for cut, p in zip(cuts(word), likely):
            for piece in cut:
                want[piece] += w * p / sum(likely)
    data = np.frombuffer(b"".join(words), np.uint8)
    got = language_id.Segmentations(pieces, data, np.array([0, 5, 8])).expected(np.log([*chance.values()]), weight)
    assert np.allclose(got, [*want.values()])


def test_a_very_long_word_keeps_its_score_finite():
    pieces = language_id.Pieces({b"ab", b"ba"} | {bytes([i]) for i in range(256)})
    models = language_id.PieceModels(pieces, ["x"], np.full((258, 1), -12.0))
    _, data, starts, ends, _, _ = language_id.distinct_words(strings(["ab" * 20_000]))
    assert np.isfinite(models.score(data, starts, ends)).all()


def test_secret_forms_and_random_strings():
    # Made-up credentials.
    ratios = secret_scan.markov(secret_scan.random_strings()) - secret_scan.markov(secret_scan.identifiers(["value", "table", "user"]))
    text = "é PASSWORD='abc12' Api_Key = \"abcdef7\" AKIA" + "Z9" * 8 + " AKIASHORT " + "0a" * 12 + " x=q7Rk2VbN9wXzT4mLp8sYd3Fh user_table_value_2024"
    found = [(secret_scan.KINDS[k], text[s:e]) for s, k, e in secret_scan.find(text, ratios)]
    assert found == [("assign", 'Api_Key = "abcdef7'), ("access", "AKIA" + "Z9" * 8), ("hex", "0a" * 12), ("random", "x=q7Rk2VbN9wXzT4mLp8sYd3Fh")]
    assert secret_scan.find("token:secret: abcdefgh", ratios) == [(0, 0, 12)]


def test_tokens_beside_and_inside_known_forms():
    # Made-up credentials.
    rng = random.Random(8)
    ratios = secret_scan.markov(secret_scan.random_strings()) - secret_scan.markov(secret_scan.identifiers(["value", "table", "user"]))
    parts = ["token=", "AKIA", "0123456789abcdef" * 2, "q7Rk2VbN9wXzT4mLp8sYd3Fh", " ", "/", "é", "Z9" * 9, "\n", "user_table_value_2024"]
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        found = secret_scan.find(text, ratios)
        known = [x for x in found if x[1] != 3]
        want = []
        for m in secret_scan.TOKEN.finditer(text):
            c = secret_scan.codes(m[0])
            if ratios[c[:-1], c[1:]].mean() >= secret_scan.LEAST_RATIO and all(m.end() <= s or e <= m.start() for s, _, e in known):
                want.append((m.start(), 3, m.end()))
        assert found == sorted(known + want)


def test_random_keys_of_letters_alone_are_found(sf001):
    # Made-up keys.
    rng, rows = random.Random(4), pq.read_table(f"{sf001}/documents.parquet", columns=["text"])["text"].to_pylist()
    words = sorted({w for text in rows[:300] for w in re.findall("[A-Za-z]{3,12}", text or "")})
    ratios = secret_scan.markov(secret_scan.random_strings()) - secret_scan.markov(secret_scan.identifiers(words[::2]))
    keys = ["".join(rng.choice(secret_scan.ALPHABET[:52]) for _ in range(32)) for _ in range(200)]
    assert all(secret_scan.find(f"a {k} b", ratios) == [(2, 3, 34)] for k in keys)
    ordinary = secret_scan.identifiers(words[1::2], 2000, seed=5) + ["-" * 80, "=" * 40, "_" * 30, "3" * 25]
    # Long numbers have the known form of hexadecimal keys, which isn't the models' doing.
    assert [x for x in ordinary if any(kind == 3 for _, kind, _ in secret_scan.find(x, ratios))] == []


def test_words_and_pairs_keep_their_own_hashes():
    n = 600_000
    batch = pa.record_batch({"doc_id": [1], "text": [" ".join(map(str, range(n)))]})
    (_, _, word, pair), = backoff.grams(iter([batch]))
    assert len(np.unique(word)) == n and len(np.unique(pair)) == n


def test_hosts_and_paths():
    assert [url_rules.host_and_path(u) for u in ("https://A.b/x/y?z#q", "x://H?/a", "nothing", None, "a://b://c/d")] == [
        ("a.b", "/x/y"), ("h", ""), ("", ""), ("", ""), ("b:", "//c/d")]


def test_network_learns_and_stays_calibrated():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(2000, 5))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    p = quality.Network(x[:1500], y[:1500]).probability(x[1500:])
    assert ((p > 0.5) == y[1500:]).mean() > 0.9 and abs(p.mean() - y[1500:].mean()) < 0.1


