"""Evaluate the language, quality and toxicity classifiers on held-out documents."""

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fareloom.llm import queries
from fareloom.llm.labelled import sample_by_label
from fareloom.llm.language_id import identify_languages, train_language_model
from fareloom.llm.string_kernel import NystromBasis, SubsequenceKernel
from fareloom.llm.toxicity import fit_sentences
from tests.llm.corpora import (
    make_documents,
    generate_text,
    read_sample_table,
    make_table,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def misleading_source(medium_source, tmp_path_factory):
    """Copy the sample data with corrupted labels on the held-out rows, to detect label leakage."""
    source_dir = tmp_path_factory.mktemp("misleading")
    corruptors = {
        "lang": lambda _: "xx",
        "quality": lambda y: 1 - y,
        "toxic": lambda y: 1 - y,
    }
    for name, held_out_fold, num_folds in (("documents", 2, 4), ("labels", 0, 5)):
        table = read_sample_table(medium_source, name)
        records = table.to_pylist()
        for record in records:
            if zlib.crc32(str(record["doc_id"]).encode()) % num_folds == held_out_fold:
                record.update(
                    {
                        key: corruptors[key](record[key])
                        for key in corruptors.keys() & record
                    }
                )
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def held_out_confusion_matrix(result, prediction_col, labels, label_col):
    labelled = result.toArrow().join(
        labels.select(["doc_id", label_col]), "doc_id", join_type="inner"
    )
    assert all(0 <= score <= 1 for score in labelled["score"].to_pylist())
    return Counter(
        collect_rows(labelled.filter(labelled["held_out"]), label_col, prediction_col)
    )


def test_language_accuracy_on_held_out_documents(
    spark, medium_source, misleading_source
):
    result = queries.document_languages(spark, misleading_source)
    labels = read_sample_table(medium_source, "documents")
    confusion = held_out_confusion_matrix(result, "lang_pred", labels, "lang")
    assert 200 < confusion.total() < 300
    assert (
        sum(n for (actual, predicted), n in confusion.items() if actual == predicted)
        > 0.97 * confusion.total()
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_recall_and_specificity_on_held_out_documents(
    spark, medium_source, misleading_source, query, label
):
    result = query(spark, misleading_source)
    confusion = held_out_confusion_matrix(
        result, "predicted", read_sample_table(medium_source, "labels"), label
    )
    assert confusion[1, 1] > 4 * confusion[1, 0]
    assert confusion[0, 0] > 9 * confusion[0, 1]


def test_language_id_uses_full_text_and_scores_unknown_scripts_low(spark):
    examples = [
        (n, generate_text(n, 200, lang), lang)
        for n in range(20)
        for lang in ("north", "south")
    ]
    model = train_language_model(
        make_documents(spark, [*examples, (99, "слово", None)])
    )
    texts = [
        f"{generate_text(0.5, 2000)} {generate_text(0.5, 6000, 'south')}".upper(),
        "совсем другие слова",
    ]
    predictions = collect_rows(
        identify_languages(make_documents(spark, enumerate(texts)), model).orderBy(
            "doc_id"
        )
    )
    assert predictions[0] == (0, "south", pytest.approx(1, abs=0.01))
    assert predictions[1][2] < 0.2
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(make_documents(spark, examples), max_languages=1)


def test_training_sample_is_bounded_and_skips_conflicting_or_null_labels(spark):
    texts = [(n, "long " * 20 if n % 2 else "short") for n in range(40)]
    label_rows = [(n, n % 2) for n in range(38)] + [
        (0, 1),
        (38, None),
        (None, 1),
        (1, 1),
    ]
    labels = make_table(spark, label_rows, doc_id="int64", toxic="int32")
    duplicated_docs = make_documents(spark, texts * 2)
    sample = sample_by_label(
        duplicated_docs, labels, "toxic", max_rows=5, max_bytes=350
    )
    assert Counter(sample.texts.to_pylist()) == {"short": 5, "long " * 20: 3}
    assert sample.available.tolist() == [18, 19]


def test_nystrom_basis_reproduces_brute_force_subsequence_kernel():
    kernel = SubsequenceKernel()
    words = ["banana", "bandana", "a", "ñandú", "cabana"]

    def brute_force_features(word):
        padded, weights = f" {word} ", Counter()
        for length in kernel.lengths:
            for positions in combinations(range(len(padded)), length):
                if (
                    num_skipped := positions[-1] - positions[0] + 1 - length
                ) <= kernel.most_skipped:
                    weights["".join(padded[i] for i in positions)] += (
                        kernel.decay**num_skipped
                    )
        return weights

    vectors = list(map(brute_force_features, words))
    gram_matrix = np.array(
        [[sum(a[key] * b[key] for key in a) for a in vectors] for b in vectors]
    )
    expected = gram_matrix / np.sqrt(
        np.outer(gram_matrix.diagonal(), gram_matrix.diagonal())
    )
    basis = NystromBasis(kernel, pa.array(words[:3]))
    embeddings = basis.coordinates(pa.array(words))
    assert embeddings @ embeddings[:3].T == pytest.approx(expected[:, :3], abs=1e-6)
    weights = np.array([1.0, -2.0, 0.5])
    assert basis.function(weights, 3.0)(pa.array(words)) == pytest.approx(
        embeddings @ weights + 3
    )


def test_toxicity_model_detects_obfuscated_insults():
    # The insults and their obfuscated variants are synthetic test data.
    insults = ["blockhead", "nincompoop", "dunce"]
    toxic = [
        f"{generate_text(n, 5)} {insults[n % 3]} {generate_text(-n, 4)}."
        for n in range(1, 61)
    ]
    clean = [f"{generate_text(n + 0.5, 10)} block dance ahead." for n in range(200)]
    model = fit_sentences(pa.array(toxic + clean), np.arange(260) < 60, landmarks=64)

    obfuscated = [
        "DUNCE!",
        "d u n c e",
        "b.l.o.c.k-head",
        "blockxhead",
        "dunnce",
        "nincom9poop",
    ]
    obfuscated += [f"{generate_text(1, 20_000)} dunce", "nincoompoop"]
    benign = [generate_text(n + 0.25, 300) for n in range(10)] + [
        "dance block",
        "x" * 500,
        "1 2 3",
        "",
    ]
    scores = model.score(pa.array(obfuscated + benign)).to_numpy()
    assert (scores >= 0.5).tolist() == [True] * len(obfuscated) + [False] * len(benign)
