"""Tokens, secrets, benchmark passages and repeated lines on made-up texts; the credentials in them are made up too."""

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.bpe import decode_tokens, encode_texts
from strata.llm.decontaminate import find_benchmark_passages
from strata.llm.repeats import remove_repeated_lines, repeatable_windows
from strata.llm.secrets import mask_secrets, scan_secrets


def table(spark, texts, name="doc_id"):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], f"{name} long, text string, id string")


def test_tokens_equal_the_tokenizer_library(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "  two  spaces\n\n\tand tabs ", "aaaaaaa anananan don't we'LL", "<|endoftext|> x <|endoftext|>", "a" * 30000,
             "Éa ß 12³ ½ 漢字かな 🙂🙂 \U00020001x Ωmega", *("".join(rng.choice("ab c.é1'\n") for _ in range(400)) for _ in range(30))]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = table(spark, texts)
    encoded = {r["doc_id"]: r for r in encode_texts(docs).collect()}
    decoded = {r["doc_id"]: r["text"] for r in decode_tokens(encode_texts(docs)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoded[i]["token_ids"], "<u4").tolist() == ids and encoded[i]["n_tokens"] == len(ids)
        assert decoded[i] == library.decode(ids, skip_special_tokens=False) == (text or "")


KEY = "AKIA" + "Q" * 16
LIVE = "Zk3" + "vB8x" * 6  # long enough to be taken for a credential


def test_secrets_with_offsets_in_characters(spark):
    texts = [None, "", f'é🙂 token = "{KEY}" and {"0af9" * 5}', "password: short", "token=password: abcdefghijklmnop",
             f"copied {'Ex4mple' * 4} here", f"copied {'Ex4mple' * 4} there", f"only {LIVE} here", f"{LIVE} again"]
    owners = ["a", "a", "a", "a", "a", "a", "b", "c", "c"]
    docs = spark.createDataFrame(list(zip(range(9), texts, owners)), "doc_id long, text string, source string")
    found = {r["doc_id"]: r["spans"] for r in scan_secrets(docs).collect()}
    assert found == {0: "", 1: "", 2: "assign:3:32,access:12:32,hex:38:58", 3: "", 4: "", 5: "", 6: "", 7: "bare:5:32", 8: "bare:0:27"}
    masked = {r["doc_id"]: r["text"] for r in mask_secrets(docs).collect()}
    assert masked[2] == 'é🙂 [SECRET]" and [SECRET]' and masked[7] == "only [SECRET] here" and masked[8] == "[SECRET] again"
    assert all(masked[i] == texts[i] for i in (0, 1, 3, 4, 5, 6))
    assert mask_secrets(docs).columns == docs.columns and scan_secrets(docs.limit(0)).count() == 0


def test_texts_are_joined_with_finished_masks(spark):
    """Only then does Spark know how small the masks are, and leave the texts where they lie."""
    docs = table(spark, ["token = abcdef01234567", "plain text"]).withColumn("source", F.lit("a"))  # a made-up credential
    plan = mask_secrets(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Window" not in plan


def test_copies_of_a_document_leave_its_credential_live(spark):
    # The tokens are made up for the test.
    rows = [(f"only {LIVE} here", "b"), (f"only {LIVE} here", "a"), (f"{LIVE} again", "b"), (f"{LIVE} again", "c"),
            (f"copied {'Ex4mple' * 4} here", "a"), (f"copied {'Ex4mple' * 4} here", "b"), (f"copied {'Ex4mple' * 4} there", "c")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, source string")
    found = {r["doc_id"]: (r["spans"], r["n_owned"]) for r in scan_secrets(docs).collect()}
    assert [found[i] for i in range(7)] == [("bare:5:32", 1)] * 2 + [("bare:0:27", 1)] * 2 + [("", 0)] * 3


def test_names_and_addresses_are_no_credentials(spark):
    # All values are made up for the test.
    harmless = ["/blog/2024/03/my-first-post-about-tea", "123e4567-e89b-12d3-a456-426614174000", "IMG_20240312_154500_portrait", "MyPhotoOfSummer2024Final",
                "well-known-state-of-the-art-2nd-edition", "ISBN-978-3-16-148410-0-2nd-edition", "/wp-content/uploads/2019/11/header2.jpg"]
    random_looking = ["q7Rt2LmX9bVc4KzP1wYd", "k3j9x2m8q1z7w4v6t5r0", "Zx81-hGt5Qw_92LmNb7Vc"]
    docs = spark.createDataFrame([(i, f"see {t} here", "a", 1, 2) for i, t in enumerate(harmless + random_looking)],
                                 "doc_id long, text string, source string, pieces int, last int")
    masked = {r["doc_id"]: r for r in mask_secrets(docs).collect()}
    assert [masked[i]["text"] for i in range(len(harmless))] == [f"see {t} here" for t in harmless]
    assert all(masked[i]["text"] == "see [SECRET] here" for i in range(len(harmless), len(masked)))
    assert {(r["pieces"], r["last"]) for r in masked.values()} == {(1, 2)}


def test_benchmark_passages_match_all_windows(spark):
    rng = random.Random(3)
    vocabulary = ["the", "Of", "a1", "é", "x", "Yes", "no", "on"]
    items = [" ".join(rng.choice(vocabulary) for _ in range(n)) for n in (30, 12, 10, 10, 6, 2)] + ["", None, "..."]
    texts = [None, "", "..", *(" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 60))) for _ in range(40)),
             "start, " + items[0].replace(" ", "; ") + " " + items[1], items[2][3:]]

    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    known = {}
    for i, item in enumerate(items):
        w = words(item)
        n = min(10, len(w))
        for j in range(len(w) - n + 1 if n else 0):
            known.setdefault(tuple(w[j:j + n]), set()).add(str(i))
    found = {r["doc_id"]: r for r in find_benchmark_passages(table(spark, texts), table(spark, items, "item_id")).collect()}
    for i, text in enumerate(texts):
        w, hit, of = words(text), set(), set()
        for window, owners in known.items():
            for j in range(len(w) - len(window) + 1):
                if tuple(w[j:j + len(window)]) == window:
                    hit.update(range(j, j + len(window)))
                    of |= owners
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(w), len(hit), sorted(of))
    assert find_benchmark_passages(table(spark, texts), table(spark, [], "item_id")).where("n_hit > 0").count() == 0


def test_repeated_lines_keep_their_first_occurrence(spark):
    line, other = "this line has Exactly six words", "and one more line of words"
    texts = [f"{line}\nshort\n{other}", None, f"new words\n  this LINE has exactly six  words\nshort", f"{other}\n{other}\nend", line, "", f"x\n{line}\n{other}"]
    found = {r["doc_id"]: r for r in remove_repeated_lines(table(spark, texts)).collect()}
    assert [found[i]["text"] for i in range(7)] == [texts[0], "", "new words\nshort", "end", "", "", "x"]
    assert [tuple(s) for s in found[3]["removed"]] == [(0, 26), (27, 53)]
    assert remove_repeated_lines(table(spark, [])).count() == 0


def test_repeated_passages_inside_different_lines(spark):
    rng = random.Random(4)
    texts = []
    shared = [[f"w{rng.randrange(900)}" for _ in range(n)] for n in (50, 49, 80, 130)]
    for i in range(40):
        words = []
        for _ in range(3):
            passage = rng.choice(shared)
            at = rng.randrange(0, 30)
            words += [f"own{i}x{rng.randrange(10**6)}" for _ in range(rng.randrange(0, 9))] + passage[at if len(passage) > 80 else 0:]
        texts.append("".join(w.upper() + rng.choice([" ", " ", " ", "  ", "\n"]) if rng.random() < 0.2 else w + " " for w in words).strip())
    texts += ["la " * 99, "la " * 49, "so " * 120, None]

    seen, cut = {}, {}
    for i, text in enumerate(texts):  # every window of every text, in order
        words = (text or "").lower().split()
        cut[i] = set()
        for j in range(len(words) - 49):
            first = seen.setdefault(tuple(words[j:j + 50]), (i, j))
            if first[0] != i or j >= first[1] + 50:
                cut[i].update(range(j, j + 50))
    found = {r["doc_id"]: r for r in remove_repeated_lines(table(spark, texts), min_words=1000).collect()}
    for i, text in enumerate(texts):
        spans = [m.span() for m in re.finditer(r"\S+", text or "")]
        removed = {j for j, (a, b) in enumerate(spans) if any(s["start"] <= a and b <= s["end"] for s in found[i]["removed"])}
        assert removed == cut[i]
        assert found[i]["text"].split() == [w for j, w in enumerate((text or "").split()) if j not in cut[i]]
    assert sum(map(len, cut.values())) > 2000


def test_windows_are_compared_only_where_stretches_differ(spark):
    copied, shared = (" ".join(f"{c}{i}" for i in range(200)) for c in "ab")
    texts = [copied, f"{shared} end", copied, f"{shared[:700]} other words", copied]
    found = repeatable_windows(table(spark, texts).select(F.col("doc_id").alias("id"), "text"), 50).collect()
    assert {r["id"] for r in found if r["digest"] is None} == {2, 3, 4}
    assert {r["id"] for r in found if r["digest"] is not None} == {1, 3}


def test_white_space_around_removed_passages(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(50)) for c in "ab")
    texts = [f"{one}\n{two}", f"start {one} end", f"begin {one}\nnext", f"top\n{two} {one}\nlast", f"from {one} {two}", f"x\n{one} stop"]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(table(spark, texts)).collect()}
    assert [found[i] for i in range(6)] == [texts[0], "start end", "begin\nnext", "top\nlast", "from", "x\nstop"]
