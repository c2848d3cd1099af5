"""The audit against a plain count over all orders, with files that arrive in any order of ids."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from paddock.llm.filter_audit import audit_files

LONG = " ".join(f"word{i}" for i in range(250))
TEXTS = [LONG, LONG.upper(), "few words", "dull " * 300, LONG + " $", None, "", LONG, "few words", "few words", "A|B", LONG, " \n"]


def plain_audit(rows, labels):
    least, fails = {}, []
    for doc_id, text, _ in rows:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append({letter for letter, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search("[#$%&*|]", text), doc_id is not None and doc_id > least[text])) if bad})
    out, shapley = defaultdict(Counter), Counter()
    for order in map("".join, permutations("ABCDE")):
        for step, own in enumerate(order):
            for (doc_id, _, part), failed in zip(rows, fails):
                row = out[part or "", order, step + 1]
                gone, now = failed & set(order[:step]), own in failed
                good, toxic = labels.get(doc_id, (None, None))
                row["kept"] += not gone and not now
                row["removed"] += not gone and now
                row["redundant"] += bool(gone) and now
                row["unique_fails"] += failed == {own}
                row["good_lost"] += not gone and now and good == 1
                row["toxic_lost"] += not gone and now and toxic == 1
                shapley[part or "", own] += not gone and now
    for (part, order, step), row in out.items():
        row["shapley"] = shapley[part, order[step - 1]]
    return out


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, 0, 1), (2, 0, 0), (9, 1, 1), (10, None, None), (None, 1, 1)],
                                 "doc_id bigint, quality int, toxic int")


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_every_order_is_counted(spark, labels, scratch_dir, files_per_batch):
    rows = [(2**60 + 1 if at == 3 else len(TEXTS) - at, text, [None, "", "en", "de"][at % 4]) for at, text in enumerate(TEXTS)]
    rows += [rows[7], (None, LONG, "en"), (None, "few words", "en"), (1, LONG, "de")]
    path = f"{scratch_dir}/docs"
    for at, row in enumerate(rows):
        spark.createDataFrame([row + ("own",)], "doc_id bigint, text string, lang string, part string").coalesce(1) \
            .write.mode("append").parquet(path)
    found = audit_files(spark, path, labels, files_per_batch=files_per_batch).collect()
    expected = plain_audit(rows, {1: (1, 0), 2: (0, 1), 9: (1, 1)})
    assert len(found) == len(expected)
    for row in found:
        counts = row.asDict()
        assert {name: counts[name] for name in counts if name not in ("part", "filter_order", "step")} \
            == expected[row.part, row.filter_order, row.step]


def test_audit_goes_on_with_new_files(spark, labels, scratch_dir):
    path, folder = f"{scratch_dir}/docs", f"{scratch_dir}/audit"
    schema = "doc_id bigint, text string, lang string"
    first, second = [(5, LONG, "en"), (6, LONG, "de")], [(4, LONG, "fr"), (7, "$", None)]
    spark.createDataFrame(first, schema).write.parquet(path)
    audit_files(spark, path, labels, folder=folder)
    spark.createDataFrame(second, schema).write.mode("append").parquet(path)
    again = {(r.part, r.filter_order, r.step): r.removed for r in audit_files(spark, path, labels, folder=folder).collect()}
    assert again == {key: row["removed"] for key, row in plain_audit(first + second, {}).items()}


def test_no_documents(spark, labels, scratch_dir):
    spark.createDataFrame([], "doc_id bigint, text string, lang string").write.parquet(f"{scratch_dir}/docs")
    assert audit_files(spark, f"{scratch_dir}/docs", labels).count() == 0
