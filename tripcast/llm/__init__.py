"""Preparation of text for language-model training.

Each module holds one operator that takes and returns DataFrames:

    near_dedup       - groups of near-identical documents (SetSketch registers)
    secret_scan      - credentials in text (one combined automaton for all rules)
    decontaminate    - benchmark passages in training text
    quality          - rule statistics judged by an isolation forest
    mixing           - a training order that follows per-source weight schedules
    warc             - web archives whose repeated payloads become revisit records
    chat             - conversation logs reduced to their longest snapshots, then rendered
    language_model   - text probabilities under a hashed maximum-entropy model
    sharding         - shards of near-equal bytes by histogram sort
    substring_dedup  - removal of passages that an earlier document already holds
    spelling         - words one edit apart, traced to their most frequent form (products of letter counts)
    jaccard_join     - groups of documents with nearly equal shingle sets (trees of count vectors)
    resampling       - a draw of the documents that read most like a target collection

`jobs` applies them to the tables of a folder.  `words` and `components` hold
what several of them share.
"""
