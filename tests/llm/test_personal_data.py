"""Spans against plain Python; all addresses and numbers are made up for the tests."""

import hashlib
import random
import re

from tracemill.llm.personal_data import document_personal_data, find_personal_data, revealing_words

SCHEMA = "doc_id long, text string"
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text):
    out = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(x) > 255 for x in m[0].split(".")):
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_spans_match_plain_python(spark, tmp_path):
    rng = random.Random(8)
    parts = ["a@b.c", "x.y@é", "@", ".", "1.2.3.4", "256.1.1.1", "0255.1.1.1", "4111 1111-1111 1111", "4111111111111112", "+1 (212) 555-0100",
             "+", "12", " ", "-", "世界 ", "a@b.co@d.e", "5", "_q@r.s", "\n", "0000000000000", "(", "%"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(400)]
    texts += [None, "", "9" * 3000, "a" * 3000 + "@", "a@b" + ".c" * 3000, "+1" + "-" * 3000]
    spark.createDataFrame(list(enumerate(texts)), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain(texts[r.doc_id])
        assert r.spans.split(",word:")[0] == want or (not want and r.spans.startswith("word:")), texts[r.doc_id][:200]
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(want.count(f"{k}:") for k in FORMS)


def test_words_that_give_a_value_away(spark):
    texts = [f"filler{chr(97 + i)} ask Zanzibar office, boss@x.org with questions {i}" for i in range(5)]
    texts += [f"ask office, person{i}@y.org with questions {i}" for i in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100, texts[0]), (0, texts[0]), (None, None)]
    got = {r.doc_id: r.words for r in find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 67
    for i in (0, 1, 2, 3, 4, 100):
        assert [texts[i % 100][w.start : w.end] for w in got[i]] == [f"filler{chr(97 + i % 100)}", "Zanzibar"]
    assert not any(got[i] for i in range(5, 65))


def test_revealing_words_match_plain_python(spark):
    rng = random.Random(4)
    words, mails = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12)], [f"m{i}@x.org" for i in range(25)]
    texts = []
    for _ in range(260):
        chosen = rng.sample(words, rng.randrange(1, 4)) + [m for m in rng.sample(mails, 2) if rng.random() < 0.4]
        chosen += [f"of{chr(97 + mails.index(m))}" for m in chosen if m in mails and rng.random() < 0.8]
        texts.append(" ".join(chosen))
    texts += ["rare friend m99@x.org", "alone without", *texts[:40], None, ""]
    held = {t: ({w for w in t.split() if "@" not in w}, {w for w in t.split() if "@" in w}) for t in texts if t}
    want = set()
    for word in {w for ws, _ in held.values() for w in ws}:
        having = [values for ws, values in held.values() if word in ws]
        if any(sum(v in values for values in having) + 0.5 >= 0.75 * (len(having) + 1) for v in set().union(*having)):
            want.add(word)
    got = [r.word for r in revealing_words(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()]
    assert sorted(got) == sorted(want) and {"rare", "friend"} < want and "alone" not in want and len(want) < 100


def test_words_are_counted_and_generalised_in_whole_texts(spark):
    far = " and so on" * 30
    texts = [f"Bo{far} {i} write to boss@x.org Common" for i in range(12)]
    texts += [f"only BO, not Bob and bo@y.org{far} number {i} of bo" for i in range(2)]
    texts += [f"Common text only not Bob of{far} number {i}" for i in range(200)]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    for i in range(12):
        assert [(w.start, w.end) for w in got[i].words if w.value == "Bo"] == [(0, 2)]
        assert got[i].text == f"[word]{far} {i} [word] [word] [email] Common"
    for i in (12, 13):
        assert [w.value for w in got[i].words] == ["BO", "bo"]
        assert got[i].text == f"only [word], not Bob and [email]{far} number {i - 12} of [word]"
    assert all(got[i].words is None and got[i].text == texts[i] for i in range(14, 214))


def test_very_long_texts_and_empty_table(spark):
    texts = ["9" * 500_000, "a" * 500_000 + "@", "a@b" + ".c" * 200_000, "+1" + "-" * 500_000, "1.2.3.4 " * 2000]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    assert [len(got[i].email or ()) for i in range(5)] == [0, 0, 1, 0, 0] and len(got[4].ip) == 2000
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).collect() == []
