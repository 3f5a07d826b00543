"""Reference SQL for the jobs whose results are fully determined.

Each constant is a DuckDB query over views named after the tables (claims,
claim_vectors, judge_calls, review_items, eval_runs) that states what the job of the same
name returns, written independently of the Spark code. The test suite runs
both and compares them.
"""

# Distinct corpus claims of the 'train' split, and their silver labels.
_TRAIN = "SELECT DISTINCT ON (id) * FROM claims WHERE dataset_split = 'train'"
_ALL = "SELECT DISTINCT ON (id) * FROM claims"
_SILVER = """CAST((coalesce(Y02A, 0) + coalesce(Y02B, 0) + coalesce(Y02C, 0) + coalesce(Y02D, 0)
     + coalesce(Y02E, 0) + coalesce(Y02P, 0) + coalesce(Y02T, 0)
     + coalesce(CASE WHEN isnan(Y02W) THEN 0 ELSE Y02W END, 0)) > 0 AS INTEGER)"""

# The working set: the largest balanced sample up to 25,000 per class, split 70/15/15.
_WS = f"""
lab AS (SELECT *, {_SILVER} AS is_green_silver FROM ({_TRAIN})),
k AS (SELECT least(25000,
        (SELECT count(*) FROM lab WHERE is_green_silver = 0),
        (SELECT count(*) FROM lab WHERE is_green_silver = 1)) AS n),
smp AS (SELECT lab.* FROM lab, k
        QUALIFY row_number() OVER (PARTITION BY is_green_silver ORDER BY md5('42:sample:' || id), id) <= k.n),
rk AS (SELECT *, row_number() OVER (ORDER BY md5('42:split:' || id), id) AS split_rank,
              count(*) OVER () AS total FROM smp),
ws AS (SELECT * EXCLUDE (total),
         CASE WHEN split_rank <= round_even(0.7::DOUBLE * total, 0) THEN 'train_silver'
              WHEN split_rank <= round_even(0.7::DOUBLE * total, 0)
                   + round_even(0.5::DOUBLE * (total - round_even(0.7::DOUBLE * total, 0)), 0) THEN 'eval_silver'
              ELSE 'pool_unlabeled' END AS split
       FROM rk)"""

SILVER_LABEL_SQL = f"SELECT id, {_SILVER} AS is_green_silver FROM ({_TRAIN})"

SILVER_LABEL_COUNTS_SQL = f"""
SELECT is_green_silver, count(*) AS count FROM ({SILVER_LABEL_SQL}) GROUP BY 1 ORDER BY 2 DESC"""

ROWS_OF_CLASS_SQL = f"""
SELECT id, text, {_SILVER} AS is_green_silver FROM ({_TRAIN}) WHERE {_SILVER} = 1"""

BALANCED_SAMPLE_SQL = f"WITH {_WS} SELECT id, text, is_green_silver FROM smp"

SHUFFLE_ROWS_SQL = f"""
SELECT id, row_number() OVER (ORDER BY md5('42:shuffle:' || id), id) - 1 AS row_idx FROM ({_TRAIN})"""

SAMPLE_FRACTION_SQL = f"""
WITH c AS ({_TRAIN})
SELECT id, text FROM c
QUALIFY row_number() OVER (ORDER BY md5('42:fraction:' || id), id)
        <= round_even(0.7::DOUBLE * count(*) OVER (), 0)"""

ASSIGN_SPLITS_SQL = f"""
WITH r AS (SELECT id, row_number() OVER (ORDER BY md5('42:split:' || id), id) AS rk,
                  count(*) OVER () AS n FROM ({_TRAIN}))
SELECT id, CASE WHEN rk <= round_even(0.7::DOUBLE * n, 0) THEN 'train_silver'
                WHEN rk <= round_even(0.7::DOUBLE * n, 0) + round_even(0.5::DOUBLE * (n - round_even(0.7::DOUBLE * n, 0)), 0)
                     THEN 'eval_silver'
                ELSE 'pool_unlabeled' END AS split
FROM r"""

BUILD_WORKING_SET_SQL = f"""
WITH {_WS}
SELECT id, publication_number, claim_no, text, Y02A, Y02B, Y02C, Y02D, Y02E, Y02P, Y02T, Y02W,
       G06F, H01M, Y04S, y02x, applicant, filing_date, dataset_split, ingested_at, is_green_silver, split
FROM ws"""

SPLIT_COUNTS_SQL = f"WITH {_WS} SELECT split, count(*) AS count FROM ws GROUP BY 1 ORDER BY 2 DESC, 1"

SPLIT_LABEL_COUNTS_SQL = f"""
WITH {_WS} SELECT split, is_green_silver, count(*) AS count FROM ws GROUP BY 1, 2 ORDER BY 1, 3 DESC"""

WORKING_SET_PREVIEW_SQL = f"""
WITH {_WS}
SELECT CAST(row_number() OVER (ORDER BY list_position(['train_silver', 'pool_unlabeled', 'eval_silver'], split),
                                        split_rank) - 1 AS INTEGER) AS position,
       id, split, is_green_silver, text
FROM ws ORDER BY position LIMIT 5"""

WORKING_SET_ROUND_TRIP_SQL = f"""
WITH {_WS} SELECT id, text, is_green_silver, split FROM ws WHERE split = 'eval_silver'"""

SPLIT_TEXT_LEAKAGE_SQL = f"""
WITH {_WS},
tr AS (SELECT DISTINCT text FROM ws WHERE split = 'train_silver' AND text IS NOT NULL)
SELECT s.split, count(*) AS n_rows, count(tr.text) AS n_leaked
FROM ws s LEFT JOIN tr ON s.text = tr.text
WHERE s.split IN ('eval_silver', 'pool_unlabeled') GROUP BY 1"""

LOAD_CORPUS_SPLIT_SQL = "SELECT id, text, dataset_split FROM claims WHERE dataset_split = 'train'"

CONCAT_TAGGED_PARTS_SQL = """
SELECT id, text, 'train' AS part FROM claims WHERE dataset_split = 'train'
UNION ALL
SELECT id, text, 'test' AS part FROM claims WHERE dataset_split = 'test'"""

_FLAG = """SELECT '{c}' AS column_name, {g} AS is_green_flag,
       count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(CAST({c} AS DOUBLE))) AS n_nan,
       count(*) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE)) AND {c} > 0) AS n_positive,
       count(*) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE)) AND {c} < 0) AS n_negative,
       count(*) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE)) AND {c} NOT IN (0, 1)) AS n_other
FROM c"""
FLAG_QUALITY_AUDIT_SQL = f"WITH c AS ({_TRAIN})\n" + "\nUNION ALL\n".join(
    _FLAG.format(c=c, g="true" if c.startswith("Y02") else "false")
    for c in ["Y02A", "Y02B", "Y02C", "Y02D", "Y02E", "Y02P", "Y02T", "Y02W", "G06F", "H01M", "Y04S", "y02x"])

SILVER_RATE_BY_APPLICANT_SQL = f"""
SELECT applicant, count(*) AS n_rows, count(*) FILTER (WHERE g = 1) AS n_green,
       count(*) FILTER (WHERE g = 1) / count(*) AS green_share
FROM (SELECT applicant, {_SILVER} AS g FROM ({_TRAIN})) GROUP BY applicant"""

VALIDATE_CORPUS_ROWS_SQL = rf"""
SELECT id, CASE WHEN text IS NULL THEN 'null_text' ELSE 'blank_text' END AS reason
FROM ({_TRAIN})
WHERE text IS NULL
   OR regexp_full_match(text, '[\t\n\x0B\f\r \x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]*')"""

DEDUPE_CORPUS_ROWS_SQL = f"SELECT id, text, dataset_split, ingested_at FROM ({_ALL})"

DUPLICATE_TEXT_GROUPS_SQL = f"""
SELECT min(id) AS min_id, count(*) AS n_ids, text FROM ({_TRAIN})
WHERE text IS NOT NULL GROUP BY text HAVING count(*) >= 2"""

REVIEW_CSV_ROUND_TRIP_SQL = f"SELECT id AS doc_id, nullif(text, '') AS text FROM ({_TRAIN})"

HASHED_TEXT_FEATURES_SQL = rf"""
WITH t AS (SELECT id, text,
             list_transform(list_filter(regexp_split_to_array(lower(text), '[^\p{{L}}\p{{N}}]+'), lambda w: w <> ''),
                            lambda w: CAST(('0x' || substr(md5(w), 1, 8)) AS UBIGINT) % 256) AS b
           FROM ({_TRAIN}))
SELECT id, CASE WHEN text IS NULL THEN NULL
                ELSE list_transform(range(256), lambda i: CAST(len(list_filter(b, lambda x: x = i)) AS DOUBLE)) END AS features
FROM t"""

# Stored vectors: validity and the latest valid vector per claim and version.
_VEC_OK = "vector IS NOT NULL AND len(vector) = dim AND len(list_filter(vector, lambda x: isnan(x))) = 0"
_IDS = "SELECT DISTINCT id FROM claims"

LATEST_CLAIM_VECTOR_SQL = f"""
SELECT claim_id, encoder_version, vector, embedded_at FROM claim_vectors
WHERE {_VEC_OK} AND claim_id IN ({_IDS})
QUALIFY row_number() OVER (PARTITION BY claim_id, encoder_version ORDER BY embedded_at DESC) = 1"""

VALIDATE_CLAIM_VECTORS_SQL = f"""
WITH v AS (SELECT DISTINCT ON (claim_id, encoder, encoder_version, embedded_at) * FROM claim_vectors)
SELECT claim_id, encoder_version, embedded_at,
       CASE WHEN claim_id NOT IN ({_IDS}) THEN 'unknown_claim'
            WHEN vector IS NULL THEN 'null_vector'
            WHEN len(vector) <> dim THEN 'wrong_length'
            ELSE 'nan_value' END AS reason
FROM v WHERE claim_id NOT IN ({_IDS}) OR NOT ({_VEC_OK})"""

CLAIMS_MISSING_VECTORS_SQL = f"""
SELECT id FROM ({_TRAIN})
WHERE id NOT IN (SELECT claim_id FROM claim_vectors WHERE encoder_version = 'v1' AND {_VEC_OK})"""

VECTOR_COVERAGE_BY_SPLIT_SQL = f"""
WITH c AS (SELECT id, dataset_split, {_SILVER} AS is_green_silver FROM ({_ALL})),
ok AS (SELECT DISTINCT claim_id FROM claim_vectors WHERE encoder_version = 'v1' AND {_VEC_OK})
SELECT dataset_split, is_green_silver, count(*) AS n_claims, count(ok.claim_id) AS n_covered,
       count(ok.claim_id) / count(*) AS covered_share
FROM c LEFT JOIN ok ON c.id = ok.claim_id GROUP BY 1, 2"""

# Judge replies: strict validation of the three fields, or the fallback.
_SUG_T = "json_type(j, '$.llm_green_suggested')"
_SUG_S = "json_extract_string(j, '$.llm_green_suggested')"
_SUG = f"""CASE
    WHEN {_SUG_T} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({_SUG_S} AS INTEGER)
    WHEN {_SUG_T} = 'DOUBLE' AND TRY_CAST({_SUG_S} AS DOUBLE) = floor(TRY_CAST({_SUG_S} AS DOUBLE))
         THEN TRY_CAST(TRY_CAST({_SUG_S} AS DOUBLE) AS INTEGER)
    WHEN {_SUG_T} = 'VARCHAR' AND regexp_full_match({_SUG_S}, '[+-]?[0-9]+') THEN TRY_CAST({_SUG_S} AS INTEGER)
    WHEN {_SUG_T} = 'BOOLEAN' THEN CASE WHEN {_SUG_S} = 'true' THEN 1 ELSE 0 END
  END"""
_VALID = f"""coalesce(status = 'ok' AND j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND ({_SUG}) IS NOT NULL
    AND json_type(j, '$.llm_confidence') = 'VARCHAR'
    AND json_extract_string(j, '$.llm_confidence') IN ('low', 'medium', 'high')
    AND json_type(j, '$.llm_rationale') = 'VARCHAR', false)"""
_PARSED = f"""SELECT *, {_VALID} AS valid
FROM (SELECT *, CASE WHEN coalesce(json_valid(response), false) THEN response END AS j
      FROM (SELECT DISTINCT ON (call_id) * FROM judge_calls))"""
_FIELDS = f"""CASE WHEN valid THEN {_SUG} END AS llm_green_suggested,
       CASE WHEN valid THEN json_extract_string(j, '$.llm_confidence') ELSE 'low' END AS llm_confidence,
       CASE WHEN valid THEN json_extract_string(j, '$.llm_rationale')
            WHEN status <> 'ok' THEN 'Error generating response: ' || coalesce(error, status)
            ELSE 'Error generating response: reply does not match the assessment schema' END AS llm_rationale,
       NOT valid AS is_fallback"""

PARSE_JUDGE_REPLIES_SQL = f"SELECT call_id, doc_id, {_FIELDS} FROM ({_PARSED})"

FINAL_ASSESSMENT_PER_DOC_SQL = f"""
SELECT run_id, doc_id, call_id, {_FIELDS} FROM ({_PARSED})
QUALIFY row_number() OVER (PARTITION BY run_id, doc_id ORDER BY attempt DESC, requested_at DESC, call_id DESC) = 1"""

ROUND_REVIEW_SHEET_SQL = f"""
SELECT f.run_id, f.doc_id, c.text, f.llm_green_suggested, f.llm_confidence, f.llm_rationale,
       '' AS human_label_is_green, '' AS human_notes
FROM ({FINAL_ASSESSMENT_PER_DOC_SQL}) f LEFT JOIN ({_ALL}) c ON f.doc_id = c.id"""

JUDGE_FALLBACK_SUMMARY_SQL = f"""
WITH calls AS (SELECT DISTINCT ON (call_id) * FROM judge_calls),
r AS (SELECT run_id, count(DISTINCT doc_id) AS n_docs, count(*) AS n_calls,
             count(*) FILTER (WHERE attempt > 1) AS n_retries,
             count(*) FILTER (WHERE status <> 'ok') AS n_failed_calls FROM calls GROUP BY 1),
f AS (SELECT run_id, count(*) FILTER (WHERE is_fallback) AS n_fallback
      FROM ({FINAL_ASSESSMENT_PER_DOC_SQL}) GROUP BY 1)
SELECT r.run_id, n_docs, n_calls, n_retries, n_failed_calls, coalesce(n_fallback, 0) AS n_fallback,
       coalesce(n_fallback, 0) / n_docs AS fallback_share
FROM r LEFT JOIN f ON r.run_id = f.run_id"""

JUDGE_CONFIDENCE_COUNTS_SQL = f"""
SELECT llm_confidence, count(*) AS count, count(*) FILTER (WHERE is_fallback) AS n_fallback
FROM ({FINAL_ASSESSMENT_PER_DOC_SQL}) GROUP BY 1 ORDER BY 2 DESC, 1"""

JUDGE_AGREEMENT_WITH_SILVER_SQL = f"""
WITH f AS ({FINAL_ASSESSMENT_PER_DOC_SQL}),
l AS (SELECT id, {_SILVER} AS g FROM ({_ALL}))
SELECT run_id, count(*) AS n, count(*) FILTER (WHERE llm_green_suggested = g) AS n_agree,
       count(*) FILTER (WHERE llm_green_suggested = g) / count(*) AS agree_share
FROM f JOIN l ON f.doc_id = l.id WHERE NOT is_fallback GROUP BY 1"""

DOCS_JUDGED_TWICE_SQL = """
SELECT doc_id, count(DISTINCT run_id) AS n_rounds, list_sort(list(DISTINCT run_id)) AS run_ids
FROM judge_calls WHERE status = 'ok' GROUP BY 1 HAVING count(DISTINCT run_id) >= 2"""

JUDGE_TOKEN_USAGE_SQL = """
SELECT run_id, model, count(*) AS n_calls, CAST(coalesce(sum(prompt_tokens), 0) AS BIGINT) AS prompt_tokens,
       CAST(coalesce(sum(completion_tokens), 0) AS BIGINT) AS completion_tokens,
       count(*) FILTER (WHERE completion_tokens >= max_tokens) AS n_at_limit
FROM (SELECT DISTINCT ON (call_id) * FROM judge_calls) GROUP BY 1, 2"""

JUDGE_PROMPTS_SQL = f"""
SELECT c.id AS doc_id,
       'You are an expert patent analyst. Evaluate the following patent claim. Rely ONLY on the provided text. '
       || 'Do not hallucinate external metadata. Provide your final assessment strictly in the requested format.'
       AS system,
       'Claim Text:' || chr(10) || c.text AS "user"
FROM ({_ALL}) c WHERE c.id IN (SELECT doc_id FROM judge_calls)"""

CLAIMS_NOT_YET_JUDGED_SQL = f"""
SELECT id, text FROM ({_TRAIN}) WHERE id NOT IN (SELECT doc_id FROM judge_calls)"""

RUN_LOG_HISTORY_SQL = """
SELECT CASE WHEN regexp_full_match("timestamp", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
            THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS run_time,
       run_type, "precision", recall, f1_score
FROM (SELECT DISTINCT * FROM eval_runs)"""

BEST_RUN_BY_TYPE_SQL = """
WITH r AS (SELECT DISTINCT * FROM eval_runs)
SELECT run_type, count(*) OVER (PARTITION BY run_type) AS n_runs, "timestamp", "precision", recall, f1_score
FROM r QUALIFY row_number() OVER (PARTITION BY run_type ORDER BY f1_score DESC, "timestamp" DESC, "precision" DESC) = 1"""

STREAM_SILVER_COUNTS_SQL = f"""
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, {_SILVER} AS is_green_silver, count(*) AS n
FROM ({_ALL}) GROUP BY 1, 2"""

RESUME_JUDGE_AFTER_STOP_SQL = """
SELECT DISTINCT run_id, doc_id FROM review_items
EXCEPT SELECT run_id, doc_id FROM judge_calls"""

# Review items with the label that the reviewer's entry stands for.
_ITEMS = """
SELECT DISTINCT ON (run_id, doc_id) *,
       CASE WHEN trim(human_label_is_green, ' ') IN ('1', '1.0') THEN 1
            WHEN trim(human_label_is_green, ' ') IN ('0', '0.0') THEN 0 END AS g FROM review_items"""

COLLECT_HUMAN_LABELS_SQL = f"""
SELECT doc_id, g AS is_green_human, run_id, count(*) OVER d AS n_labels, min(g) OVER d <> max(g) OVER d AS is_disputed
FROM ({_ITEMS}) WHERE g IS NOT NULL WINDOW d AS (PARTITION BY doc_id)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY reviewed_at DESC NULLS LAST, run_id DESC) = 1"""

PUBLISH_LABELLED_CORPUS_SQL = f"""
WITH h AS ({COLLECT_HUMAN_LABELS_SQL})
SELECT c.id, c.text, coalesce(h.is_green_human, {_SILVER}) AS is_green,
       CASE WHEN h.doc_id IS NULL THEN 'silver' ELSE 'human' END AS label_source
FROM ({_ALL}) c LEFT JOIN h ON h.doc_id = c.id"""

ROUND_OUTCOME_REPORT_SQL = f"""
WITH f AS ({FINAL_ASSESSMENT_PER_DOC_SQL}),
j AS (SELECT i.run_id, i.g, f.doc_id IS NOT NULL AS judged, coalesce(i.g IS NOT NULL AND NOT f.is_fallback, false) AS both_known,
             f.llm_green_suggested AS s
      FROM ({_ITEMS}) i LEFT JOIN f ON f.run_id = i.run_id AND f.doc_id = i.doc_id)
SELECT run_id, count(*) AS n_queued, count(*) FILTER (WHERE judged) AS n_judged, count(g) AS n_reviewed,
       count(*) FILTER (WHERE both_known) AS n_compared, count(*) FILTER (WHERE both_known AND s <> g) AS n_overruled,
       CASE WHEN count(*) FILTER (WHERE both_known) > 0
            THEN count(*) FILTER (WHERE both_known AND s <> g) / count(*) FILTER (WHERE both_known) END AS overruled_share
FROM j GROUP BY run_id"""

# What the rule-based stand-in judge finds in a text, and why it fails on one.
_FOUND = """list_filter(['solar', 'battery', 'hydrogen', 'heat pump', 'fuel cell'],
       lambda p: contains(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), p))"""
_FAILURE = "CASE WHEN text IS NULL THEN 'no text' WHEN length(text) > 20000 THEN 'text too long' END"

JUDGE_CLAIMS_KEYWORD_SQL = f"""
WITH f AS (SELECT id, {_FOUND} AS found, {_FAILURE} AS failure FROM ({_TRAIN})),
r AS (SELECT *, CASE WHEN failure IS NOT NULL THEN failure
                     WHEN len(found) > 2 THEN 'reply does not match the assessment schema' END AS problem FROM f)
SELECT id AS doc_id, CASE WHEN problem IS NULL THEN CAST(len(found) > 0 AS INTEGER) END AS llm_green_suggested,
       CASE WHEN problem IS NOT NULL OR len(found) = 0 THEN 'low' WHEN len(found) = 1 THEN 'medium' ELSE 'high' END
       AS llm_confidence,
       CASE WHEN problem IS NOT NULL THEN 'Error generating response: ' || problem
            WHEN len(found) = 0 THEN 'none' ELSE array_to_string(found, ', ') END AS llm_rationale,
       problem IS NOT NULL AS is_fallback
FROM r"""

FINISH_STOPPED_ROUNDS_SQL = f"""
WITH p AS (SELECT q.run_id, q.doc_id, c.text FROM ({RESUME_JUDGE_AFTER_STOP_SQL}) q LEFT JOIN ({_ALL}) c ON c.id = q.doc_id),
r AS (SELECT *, {_FOUND} AS found, {_FAILURE} AS failure FROM p)
SELECT run_id, doc_id, 1 AS attempt, CASE WHEN failure IS NULL THEN 'ok' ELSE 'error' END AS status, failure AS error,
       CASE WHEN failure IS NULL THEN length(text) END AS prompt_tokens,
       CASE WHEN failure IS NULL THEN CASE WHEN len(found) = 0 THEN 4 ELSE length(array_to_string(found, ', ')) END END
       AS completion_tokens
FROM r"""

#: Job name -> reference SQL, for the jobs whose output is fully determined.
REFERENCE_SQL = {
    "silver_label": SILVER_LABEL_SQL,
    "silver_label_counts": SILVER_LABEL_COUNTS_SQL,
    "rows_of_class": ROWS_OF_CLASS_SQL,
    "balanced_sample": BALANCED_SAMPLE_SQL,
    "shuffle_rows": SHUFFLE_ROWS_SQL,
    "sample_fraction": SAMPLE_FRACTION_SQL,
    "assign_splits": ASSIGN_SPLITS_SQL,
    "build_working_set": BUILD_WORKING_SET_SQL,
    "split_counts": SPLIT_COUNTS_SQL,
    "split_label_counts": SPLIT_LABEL_COUNTS_SQL,
    "working_set_preview": WORKING_SET_PREVIEW_SQL,
    "working_set_round_trip": WORKING_SET_ROUND_TRIP_SQL,
    "split_text_leakage": SPLIT_TEXT_LEAKAGE_SQL,
    "load_corpus_split": LOAD_CORPUS_SPLIT_SQL,
    "concat_tagged_parts": CONCAT_TAGGED_PARTS_SQL,
    "flag_quality_audit": FLAG_QUALITY_AUDIT_SQL,
    "silver_rate_by_applicant": SILVER_RATE_BY_APPLICANT_SQL,
    "validate_corpus_rows": VALIDATE_CORPUS_ROWS_SQL,
    "dedupe_corpus_rows": DEDUPE_CORPUS_ROWS_SQL,
    "duplicate_text_groups": DUPLICATE_TEXT_GROUPS_SQL,
    "review_csv_round_trip": REVIEW_CSV_ROUND_TRIP_SQL,
    "hashed_text_features": HASHED_TEXT_FEATURES_SQL,
    "latest_claim_vector": LATEST_CLAIM_VECTOR_SQL,
    "validate_claim_vectors": VALIDATE_CLAIM_VECTORS_SQL,
    "claims_missing_vectors": CLAIMS_MISSING_VECTORS_SQL,
    "vector_coverage_by_split": VECTOR_COVERAGE_BY_SPLIT_SQL,
    "parse_judge_replies": PARSE_JUDGE_REPLIES_SQL,
    "final_assessment_per_doc": FINAL_ASSESSMENT_PER_DOC_SQL,
    "round_review_sheet": ROUND_REVIEW_SHEET_SQL,
    "judge_fallback_summary": JUDGE_FALLBACK_SUMMARY_SQL,
    "judge_confidence_counts": JUDGE_CONFIDENCE_COUNTS_SQL,
    "judge_agreement_with_silver": JUDGE_AGREEMENT_WITH_SILVER_SQL,
    "docs_judged_twice": DOCS_JUDGED_TWICE_SQL,
    "judge_token_usage": JUDGE_TOKEN_USAGE_SQL,
    "judge_prompts": JUDGE_PROMPTS_SQL,
    "claims_not_yet_judged": CLAIMS_NOT_YET_JUDGED_SQL,
    "resume_judge_after_stop": RESUME_JUDGE_AFTER_STOP_SQL,
    "finish_stopped_rounds": FINISH_STOPPED_ROUNDS_SQL,
    "judge_claims_keyword": JUDGE_CLAIMS_KEYWORD_SQL,
    "embed_claims_hashed": HASHED_TEXT_FEATURES_SQL,
    "collect_human_labels": COLLECT_HUMAN_LABELS_SQL,
    "publish_labelled_corpus": PUBLISH_LABELLED_CORPUS_SQL,
    "round_outcome_report": ROUND_OUTCOME_REPORT_SQL,
    "run_log_history": RUN_LOG_HISTORY_SQL,
    "best_run_by_type": BEST_RUN_BY_TYPE_SQL,
    "stream_silver_counts": STREAM_SILVER_COUNTS_SQL,
    "stream_dedupe_corpus": DEDUPE_CORPUS_ROWS_SQL,
    "stream_judge_assessments": FINAL_ASSESSMENT_PER_DOC_SQL,
    "stream_judge_fallback_summary": JUDGE_FALLBACK_SUMMARY_SQL,
    "stream_vector_quarantine": VALIDATE_CLAIM_VECTORS_SQL,
}
