"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import brute_force_components, split_words
from wattmix.llm.corpus import read_documents, read_labels
from wattmix.llm.tokens import TOKEN_ID_DTYPE, get_tokenizer_path
from wattmix.sources.scratch import materialize


def test_stages_filter_previous_output_and_pieces_decode_to_mixed_documents(
    spark, medium_dir
):
    stage_dfs = [read_documents(spark, medium_dir)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], medium_dir), "test"))
    raw, filtered, exact_deduped, near_deduped, mixed = (
        sorted(df.collect()) for df in stage_dfs
    )
    assert (
        set(mixed) < set(near_deduped) < set(exact_deduped) < set(filtered) < set(raw)
    )

    filtered_ids = {row.doc_id for row in filtered}
    labels = read_labels(spark, medium_dir, "quality").collect()
    assert (
        np.mean([(doc_id in filtered_ids) == label for doc_id, label in labels]) > 0.98
    )
    assert exact_deduped == sorted(
        {" ".join(row.text.split()): row for row in filtered[::-1]}.values()
    )
    canonical_ids = [
        doc_id
        for doc_id, _, _, is_kept in brute_force_components(exact_deduped)
        if is_kept
    ]
    assert [row.doc_id for row in near_deduped] == canonical_ids
    word_budget, sampled_words = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert (
        0.97 * word_budget < sampled_words <= word_budget
        and max(Counter(mixed).values()) <= 3
    )

    pieces = corpus_pipeline.run(spark, medium_dir).orderBy("piece").collect()
    first_piece_counts = Counter(row.doc_id for row in pieces if row.piece == 0)
    assert first_piece_counts == Counter(row.doc_id for row in mixed)
    pieces_by_doc = defaultdict(dict)
    for row in pieces:
        pieces_by_doc[row.doc_id][row.piece] = row.ids
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for row in mixed:
        *ids, eos_id = np.frombuffer(
            b"".join(pieces_by_doc[row.doc_id].values()), TOKEN_ID_DTYPE
        ).tolist()
        assert eos_id == 0 and tokenizer.decode(ids) == row.text
