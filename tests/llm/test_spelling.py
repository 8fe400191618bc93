import random
import re

from bizregister.llm.spelling import common_prefixes, letter_runs, one_edit_away, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts: list, dominance: int = 2) -> dict:
    counts = {}
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            counts[word] = counts.get(word, 0) + 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    rows, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= dominance * n else None
        rows[word] = n, len(near)
    out = {}
    for word, (n, near) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = forms[word], root, n, near, counts.get(forms[word])
    return out


def found(df) -> dict:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_search_of_a_sorted_list_finds_every_word_one_edit_away():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abc", k=rng.randint(5, 8))) for _ in range(400)})
    shared = common_prefixes(words)
    for word in words:
        near = {words[i] for i in one_edit_away(words, shared, word, 1)}
        assert near == {w for w in words if w > word and w[0] == word[0] and one_edit(w, word)}


def test_variants_match_comparing_all_words(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("aabcé", k=rng.randint(4, 8))) for _ in range(150)] + ["Straße", "strasse", "STRASSE"]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(20)] + [None, "", "  ", "ÀÉÎõü " * 3, "12,5 x-y"]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    want = expected(texts)
    assert any(form for form, *_ in want.values())
    assert found(spelling_variants(docs)) == want
    assert found(spelling_variants(docs, shard=20)) == want  # stretches that span several shards


def test_chains_of_forms_lead_to_the_last(spark):
    # Made-up words, each one letter from the next and half as frequent.
    words = ["abcde", "abcdf", "abcgf", "abhgf", "aihgf"]
    text = " ".join(w for i, w in enumerate(words) for _ in range(3 * 2 ** i))
    rows = found(spelling_variants(spark.createDataFrame([(text,)], "text string")))
    assert {w: r[1] for w, r in rows.items()} == dict.fromkeys(words, "aihgf")


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0


def test_long_texts_are_read_in_stretches_without_cutting_words():
    text = "naïve words, " * 200_000 + "x" * 2_000_000 + " end"
    parts = list(letter_runs(text))
    assert len(parts) > 2
    assert [w for p in parts for w in p] == re.findall("[A-Za-zÀ-ÿ]+", text)
