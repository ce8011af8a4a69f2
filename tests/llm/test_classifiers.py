"""Held-out tests for the quality, language and toxicity classifiers, plus component tests."""

import random
import subprocess
import sys
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import lit

from strataframe.llm import ftrl, string_kernel
from strataframe.llm.additive_model import AdditiveModel
from strataframe.llm.jitter import ObfuscationMatcher, match_obfuscated_words
from strataframe.llm.language import LanguageIdentifier
from strataframe.llm.quality_classifier import (
    FEATURES,
    QualityClassifier,
    extract_text_features,
)
from strataframe.llm.svm import fit_svm
from strataframe.llm.toxicity import ToxicityClassifier
from strataframe.llm.training import balanced_sample, collect_texts
from tests.llm.made_up import SYLLABLES, junk, prose

# Mild insults inserted into synthetic text to create toxic examples.
INSULTS = ("nitwit", "blockhead", "scoundrel", "buffoon")


def collect_scores(classifier, docs_df):
    return [row.score for row in classifier.score(docs_df).orderBy("doc_id").collect()]


def test_samples_are_bounded_balanced_and_independent_of_partitioning(table):
    class_sizes = {"rare": 10, "usual": 600, "hot": 3000}
    rows = [
        (f"{label:5} {i:4}", label)
        for label, size in class_sizes.items()
        for i in range(size)
    ]
    labeled_df = table("text string, label string", rows)
    sample_df = balanced_sample(labeled_df, "text", 400)
    counts = Counter(row.label for row in sample_df.collect())
    assert counts["rare"] == 10 and min(counts["usual"], counts["hot"]) > 150
    assert counts.total() <= 400
    collected = collect_texts(sample_df, 1005)
    assert len(collected) == 100
    assert collected == collect_texts(
        balanced_sample(labeled_df.repartition(7), "text", 400), 1005
    )


def test_classifiers_unpickle_without_library_installed():
    pickled = cloudpickle.dumps(
        [QualityClassifier, LanguageIdentifier, ToxicityClassifier]
    )
    script = "import pickle, sys; sys.modules['strataframe'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)


def test_text_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array(["x", "Go go go!\nGo go go!\n#1 #1 #1"]))[1],
        )
    )
    assert features == pytest.approx(
        {
            **dict(zip(FEATURES, np.array([2, 10, 3, 8, 2, 0, 3]) / 28)),
            **{"words": 9, "mean_word_length": 20 / 9, "short_word_share": 1},
            **{
                "distinct_word_share": 4 / 9,
                "top_word_share": 3 / 9,
                "stutter_share": 2 / 9,
            },
            **{
                "repeated_pair_share": 3 / 9,
                "words_per_line": 3,
                "repeated_line_share": 1 / 3,
            },
        }
    )


def test_additive_model_needs_interaction_term_to_learn_xor():
    features = np.random.default_rng(0).standard_normal((4000, 5))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    main_effects_model, interaction_model = (
        AdditiveModel.fit(features[:3000], labels[:3000], pairs=n) for n in (0, 1)
    )
    assert interaction_model.terms[-1].features == (1, 3)
    assert (
        (main_effects_model.log_odds(features[3000:]) > 0) == labels[3000:]
    ).mean() < 0.6
    assert (
        (interaction_model.log_odds(features[3000:]) > 0) == labels[3000:]
    ).mean() > 0.95


def test_predicts_quality_for_held_out_and_edge_case_rows(
    corpus, draw, odd_corpus, odd_result
):
    texts = [
        (prose if i % 5 else junk)(draw, draw.randint(20, 200)) for i in range(600)
    ]
    docs_df = corpus(texts)
    labels_df = docs_df.selectExpr(
        "doc_id", "if(doc_id < 400, int(doc_id % 5 > 0), null) quality"
    )
    classifier = QualityClassifier.fit(
        docs_df, labels_df.union(labels_df), most_rows=300
    )
    held_out_scores = np.array(collect_scores(classifier, docs_df))[400:]
    assert ((held_out_scores >= 0.3) == (np.arange(200) % 5 > 0)).mean() >= 0.98

    rows_by_id = odd_result(classifier.score(odd_corpus), "score", "predicted")
    assert [rows_by_id[i].score for i in range(3)] == [0, 0, 0]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows_by_id.values()
    )


@pytest.mark.parametrize("label, good", [(None, True), (0, False), (1, True)])
def test_classifiers_handle_fewer_than_two_classes(odd_corpus, corpus, label, good):
    labels_df = odd_corpus.withColumns(
        {name: lit(label) for name in ("quality", "toxic")}
    )
    [score] = collect_scores(
        QualityClassifier.fit(odd_corpus, labels_df), corpus(["ta re"])
    )
    assert (score >= 0.5) == good
    assert collect_scores(
        ToxicityClassifier.fit(odd_corpus, labels_df), corpus(["ta re"])
    ) == [0]


def test_classifiers_handle_empty_input(odd_corpus):
    empty_df = odd_corpus.limit(0).selectExpr("*", "1 quality", "1 toxic", "'aa' lang")
    assert collect_scores(QualityClassifier.fit(empty_df, empty_df), empty_df) == []
    assert collect_scores(ToxicityClassifier.fit(empty_df, empty_df), empty_df) == []
    identifier = LanguageIdentifier.fit(empty_df)
    assert identifier.predict(empty_df).collect() == []
    predictions_df = identifier.predict(odd_corpus).select("lang_pred", "score")
    assert set(predictions_df.collect()) == {("und", 0)}


def test_classifiers_train_on_edge_case_rows(odd_corpus, corpus):
    labeled_df = odd_corpus.selectExpr(
        "*", "doc_id % 2 quality", "doc_id % 2 toxic", "source lang"
    )
    for classifier_cls in (QualityClassifier, ToxicityClassifier):
        assert (
            0
            <= collect_scores(
                classifier_cls.fit(labeled_df, labeled_df), corpus(["ta re"])
            )[0]
            <= 1
        )
    assert LanguageIdentifier.fit(labeled_df).languages == ("s0", "s1", "s2")


def test_identifies_language_for_held_out_and_edge_case_rows(
    table, draw, odd_corpus, odd_result
):
    languages = draw.choices(list(SYLLABLES), [20, 5, 5, 1], k=900)
    rows = [
        (i, prose(draw, draw.randint(3, 80), lang), lang)
        for i, lang in enumerate(languages)
    ]
    docs_df = table("doc_id long, text string, lang string", rows)
    identifier = LanguageIdentifier.fit(docs_df.filter("doc_id < 600"), most_rows=300)
    held_out_rows = identifier.predict(docs_df.filter("doc_id >= 600")).collect()
    accuracy = np.mean([row.lang == row.lang_pred for row in held_out_rows])
    assert accuracy >= 0.98
    assert np.mean([row.score for row in held_out_rows]) == pytest.approx(
        accuracy, abs=0.03
    )

    rows_by_id = odd_result(identifier.predict(odd_corpus), "lang_pred", "score")
    assert [rows_by_id[i].lang_pred for i in range(6)] == ["und"] * 4 + ["aa"] * 2
    assert rows_by_id[6].lang_pred in SYLLABLES and all(
        0 <= row.score <= 1 for row in rows_by_id.values()
    )


def test_l1_penalty_zeroes_noise_feature_weights():
    labels = np.arange(1000) % 3
    col_indices = np.column_stack(
        [labels, np.random.default_rng(0).integers(3, 200, 1000)]
    ).ravel()
    features = ftrl.SparseRows(
        col_indices, np.ones(2000, np.float32), np.arange(0, 2001, 2)
    )
    dense_weights, sparse_weights = (
        ftrl.train(features, labels, (3, 200), l1, 0.1) for l1 in (0, 1.5)
    )
    assert np.count_nonzero(sparse_weights) < 20 < 500 < np.count_nonzero(dense_weights)
    assert (features.logits(sparse_weights).argmax(axis=1) == labels).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.standard_normal((5000, 4))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert ftrl.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_kernel_and_nystrom_map_match_brute_force_subsequences():
    def compute_subsequence_features(word):
        padded, weights = f"\1{word}\1", Counter()
        for indices in combinations(
            range(len(padded)), string_kernel.SUBSEQUENCE_LENGTH
        ):
            num_skips = indices[-1] - indices[0] + 1 - string_kernel.SUBSEQUENCE_LENGTH
            if num_skips <= string_kernel.MAX_SKIPS:
                weights["".join(padded[i] for i in indices)] += (
                    string_kernel.DECAY**num_skips
                )
        norm = np.linalg.norm(list(weights.values()))
        return {key: weight / norm for key, weight in weights.items()}

    words = ["nitwit", "nixtwit", "banana", "ananas", "ab", "a", "", "süß", "aaaaaaaa"]
    features = list(map(compute_subsequence_features, words))
    cosines = [
        [sum(a[key] * b.get(key, 0) for key in a) for a in features] for b in features
    ]
    expected = np.array(cosines) ** string_kernel.DEGREE
    kernel = string_kernel.LandmarkKernel(pa.array(words))
    assert kernel.matrix(pa.array(words)) == pytest.approx(expected, abs=1e-6)
    nystrom_features = kernel.matrix(pa.array(words)) @ kernel.whitening()
    assert nystrom_features @ nystrom_features.T == pytest.approx(expected, abs=1e-5)


def test_obfuscation_matching_agrees_with_brute_force_insertions_and_deletions(draw):
    def is_obfuscation_of(word, landmark):
        length = len(landmark)
        is_insertion = len(word) <= length + 2 and tuple(landmark) in combinations(
            word, length
        )
        is_deletion = word in (
            landmark[:i] + landmark[i + 1 :] for i in range(1, length - 1)
        )
        return (is_insertion and length >= 4) or (is_deletion and length >= 5)

    landmarks = ["aßc", "aßca", "ccaßß", "ßaaccaß"]
    words = [
        "".join(draw.choices("aßc", k=draw.randint(0, 11))) for _ in range(9000)
    ] + landmarks
    match_indices = match_obfuscated_words(pa.array(words), pa.array(landmarks))
    assert 100 < (match_indices >= 0).sum() and list(match_indices[-4:]) == [
        -1,
        1,
        2,
        3,
    ]
    for word, match_index in zip(words, match_indices):
        assert match_index in (
            [
                i
                for i, landmark in enumerate(landmarks)
                if is_obfuscation_of(word, landmark)
            ]
            or [-1]
        )


def test_obfuscation_matcher_skips_benign_words_and_ambiguous_landmarks():
    benign_words = pa.array(["flood", "footle", "formol"])
    matcher = ObfuscationMatcher.fit(
        pa.array(["fool", "dunce"]), np.array([60, 60]), benign_words
    )
    assert matcher.landmarks.to_pylist() == ["dunce"]
    matcher = ObfuscationMatcher.fit(
        pa.array(["fool", "dunce"]), np.array([600, 60]), benign_words
    )
    # The misspellings are intentional, synthetic obfuscations.
    restored = matcher.restored(pa.array(["footle", "foxoql", "dnce", "flood", ""]))
    assert restored.to_pylist() == ["footle", "fool", "dunce", "flood", ""]
    assert matcher.restored(benign_words[:0]).to_pylist() == []


def test_svm_converges_to_zero_gradient():
    features = np.random.default_rng(0).standard_normal((300, 6))
    labels = np.sign(features[:, 0] - features[:, 1] ** 2 + 0.5)
    weights, bias = fit_svm(features, labels, cost=2.0)
    dual_coefs = 2.0 * labels * (1 - labels * (features @ weights + bias)).clip(min=0)
    assert [*weights, bias] == pytest.approx(
        [*dual_coefs @ features, dual_coefs.sum()], abs=1e-3
    )


@pytest.fixture(scope="module")
def toxicity(corpus):
    """Return a classifier trained on documents 0-599, and all 800 documents (every fourth toxic)."""
    rng, texts = random.Random(1), []
    for i in range(800):
        words = prose(rng, rng.randint(20, 150), rng.choice(list(SYLLABLES))).split(" ")
        for insult in rng.choices(INSULTS, k=0 if i % 4 else rng.randint(1, 3)):
            words.insert(rng.randrange(len(words)), insult)
        texts.append(" ".join(words))
    docs_df = corpus(texts)
    labels_df = docs_df.filter("doc_id < 600").selectExpr(
        "doc_id", "int(doc_id % 4 = 0) toxic"
    )
    return ToxicityClassifier.fit(docs_df, labels_df), docs_df


def test_predicts_toxicity_for_held_out_and_edge_case_rows(
    toxicity, odd_corpus, odd_result
):
    assert ((np.array(collect_scores(*toxicity)) >= 0.3) == (np.arange(800) % 4 == 0))[
        600:
    ].all()
    rows_by_id = odd_result(toxicity[0].score(odd_corpus), "score", "predicted")
    assert [rows_by_id[i].score for i in range(4)] == [0] * 4
    assert not any(row.predicted for row in rows_by_id.values())


def test_detects_obfuscated_insults_at_end_of_long_texts(toxicity, corpus, draw):
    # The misspellings are intentional, synthetic obfuscations.
    obfuscated = [
        "N.I.T.W.I.T",
        "b u f f o o n",
        "block-head",
        "scounxdrel",
        "nitwiit",
        "buf7foon!",
    ]
    clean_text = prose(draw, 20_000)
    scores = collect_scores(
        toxicity[0],
        corpus([clean_text, *(f"{clean_text} ta {word}" for word in obfuscated)]),
    )
    assert scores[0] < 0.3 <= min(scores[1:])


def compute_detection_rate(classifier, rng, obfuscate):
    """Return the detection rate with a synthetic obfuscation at each inner letter of each insult."""
    splits = [(word[:i], word[i:]) for word in INSULTS for i in range(1, len(word) - 1)]
    texts = pa.array(
        [f"{prose(rng, 8)} {prefix}{obfuscate(suffix)}" for prefix, suffix in splits]
    )
    return (classifier.probabilities(texts).to_numpy() >= 0.3).mean()


def test_detects_insults_with_masked_letter(toxicity, draw):
    assert (
        compute_detection_rate(toxicity[0], draw, lambda suffix: f"*{suffix[1:]}")
        >= 0.9
    )


def test_detects_insults_with_two_inserted_letters(toxicity, draw):
    assert (
        compute_detection_rate(
            toxicity[0], draw, lambda suffix: f"x{suffix[0]}q{suffix[1:]}"
        )
        >= 0.9
    )
