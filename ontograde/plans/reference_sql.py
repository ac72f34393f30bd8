"""Reference SQL (DuckDB dialect) stating what the main jobs return.

Each constant is a complete query over the input tables registered as views under their own
names (`specimen_valid`, `visit_valid`, `concept_terms`, `ontology_catalog`, ...). The batch is
the placeholder `{batch}`, filled in by `reference_sql`. Tests run these queries in DuckDB and compare their
results with the Spark jobs.
"""

from __future__ import annotations

# Profiled columns of each feed with the SQL that renders a cell as profiled text.
SPECIMEN_PROFILED = [
    ("record_id", "CAST(record_id AS VARCHAR)"),
    ("subject_code", "subject_code"),
    ("accession_no", "accession_no"),
    ("specimen_type", "specimen_type"),
    ("body_site", "body_site"),
    ("diagnosis_text", "diagnosis_text"),
    ("drug_name", "drug_name"),
    ("sample_colour", "sample_colour"),
    ("clinician_note", "clinician_note"),
    ("site_id", "CAST(site_id AS VARCHAR)"),
    ("is_fasting", "CAST(is_fasting AS VARCHAR)"),
    (
        "collected_at",
        "strftime(timezone('UTC', collected_at), '%Y-%m-%d %H:%M:%S') || "
        "CASE WHEN epoch_us(collected_at) % 1000000 = 0 THEN '' ELSE '.' || "
        "rtrim(lpad(CAST(epoch_us(collected_at) % 1000000 AS VARCHAR), 6, '0'), '0') END",
    ),
]

VISIT_PROFILED = [
    ("visit_id", "CAST(visit_id AS VARCHAR)"),
    ("subject_code", "subject_code"),
    ("department", "department"),
    ("visit_reason", "visit_reason"),
    ("discharge_status", "discharge_status"),
    ("home_region", "home_region"),
    ("payer", "payer"),
    ("admitted_on", "strftime(admitted_on, '%Y-%m-%d')"),
]


def cells_sql(feed: str, profiled: list[tuple[str, str]], where: str = "TRUE") -> str:
    """(ts, field_name, field_value) for every profiled cell of a feed."""
    parts = [
        f"SELECT processing_dttm AS ts, '{name}' AS field_name, {expr} AS field_value "
        f"FROM {feed} WHERE {where}"
        for name, expr in profiled
    ]
    return "\nUNION ALL\n".join(parts)


SPECIMEN_BATCH_CELLS = cells_sql("specimen_valid", SPECIMEN_PROFILED, "processing_dttm = '{batch}'")
SPECIMEN_ALL_CELLS = cells_sql("specimen_valid", SPECIMEN_PROFILED)
VISIT_ALL_CELLS = cells_sql("visit_valid", VISIT_PROFILED)

VALUE_FREQUENCIES_SQL = f"""
SELECT field_name, field_value, count(*) AS frequency
FROM ({SPECIMEN_BATCH_CELLS}) c
GROUP BY field_name, field_value
"""

NONBLANK_VALUE_FREQUENCIES_SQL = f"""
SELECT field_name, field_value, count(*) AS frequency
FROM ({SPECIMEN_BATCH_CELLS}) c
WHERE field_value IS NOT NULL AND field_value <> ''
GROUP BY field_name, field_value
"""

# Phrases of the vocabulary: one PREF per concept, one SYN per synonym, tokenised.
PHRASES_CTE = r"""
concepts AS (
  SELECT * FROM concept_terms
  QUALIFY row_number() OVER (PARTITION BY class_uri ORDER BY pref_label) = 1
),
raw_phrases AS (
  SELECT class_uri, ontology_uri, 'PREF' AS match_type, pref_label AS phrase FROM concepts
  UNION ALL
  SELECT class_uri, ontology_uri, 'SYN' AS match_type, unnest(synonyms) AS phrase FROM concepts
),
tok_phrases AS (
  SELECT DISTINCT class_uri, ontology_uri, match_type, phrase,
         regexp_extract_all(lower(phrase), '[\p{L}\p{N}]+') AS toks
  FROM raw_phrases WHERE phrase IS NOT NULL
),
phrases AS (
  SELECT class_uri, ontology_uri, match_type, phrase,
         array_to_string(toks, ' ') AS tokens_text, CAST(len(toks) AS INTEGER) AS n_tokens
  FROM tok_phrases WHERE len(toks) > 0
)"""

VOCABULARY_PHRASES_SQL = f"""
WITH {PHRASES_CTE}
SELECT class_uri, ontology_uri, match_type, phrase, tokens_text, n_tokens FROM phrases
"""


def hits_cte(terms_sql: str) -> str:
    """CTEs `terms(term)` → `hits` → `scores` → `best` over the given distinct texts."""
    return rf"""
terms AS ({terms_sql}),
term_tokens AS (
  SELECT term, regexp_extract_all(lower(term), '[\p{{L}}\p{{N}}]+') AS toks FROM terms
),
starts AS (
  SELECT term, toks, unnest(range(1, len(toks) + 1)) AS start FROM term_tokens
),
lengths AS (SELECT DISTINCT n_tokens FROM phrases),
grams AS (
  SELECT s.term, s.start, l.n_tokens,
         array_to_string(list_slice(s.toks, s.start, s.start + l.n_tokens - 1), ' ') AS gram
  FROM starts s, lengths l
  WHERE s.start + l.n_tokens - 1 <= len(s.toks)
),
hits AS (
  SELECT DISTINCT g.term, CAST(g.start AS INTEGER) AS start, g.n_tokens, p.class_uri,
         p.ontology_uri, p.match_type, p.phrase,
         (CASE WHEN p.match_type = 'PREF' THEN 10 ELSE 5 END)
           + (CASE WHEN p.n_tokens >= 2 THEN 3 ELSE 0 END) AS weight
  FROM grams g JOIN phrases p ON g.gram = p.tokens_text AND g.n_tokens = p.n_tokens
),
covered AS (
  SELECT term, ontology_uri, unnest(range(start, start + n_tokens)) AS pos, weight FROM hits
),
position_weights AS (
  SELECT term, ontology_uri, pos, max(weight) AS weight FROM covered
  GROUP BY term, ontology_uri, pos
),
scores AS (
  SELECT term, ontology_uri, CAST(sum(weight) AS INTEGER) AS score FROM position_weights
  GROUP BY term, ontology_uri
),
best_ontology AS (
  SELECT * FROM scores
  QUALIFY row_number() OVER (PARTITION BY term ORDER BY score DESC, ontology_uri) = 1
),
best AS (
  SELECT h.term, h.ontology_uri, h.class_uri, h.match_type, h.phrase AS matched_text, b.score
  FROM hits h JOIN best_ontology b ON h.term = b.term AND h.ontology_uri = b.ontology_uri
  QUALIFY row_number() OVER (
    PARTITION BY h.term
    ORDER BY h.start, h.n_tokens DESC, h.match_type, h.class_uri, h.phrase) = 1
)"""


ALL_TERMS = f"""
SELECT DISTINCT field_value AS term FROM (
  {SPECIMEN_ALL_CELLS}
  UNION ALL
  {VISIT_ALL_CELLS}
) c WHERE field_value IS NOT NULL AND field_value <> ''
"""

ANNOTATE_TERMS_SQL = f"""
WITH {PHRASES_CTE}, {hits_cte(ALL_TERMS)}
SELECT term, start, n_tokens, class_uri, ontology_uri, match_type, phrase FROM hits
"""

TERM_ONTOLOGY_SCORES_SQL = f"""
WITH {PHRASES_CTE}, {hits_cte(ALL_TERMS)}
SELECT term, ontology_uri, score FROM scores
"""

BEST_ANNOTATION_SQL = f"""
WITH {PHRASES_CTE}, {hits_cte(ALL_TERMS)}
SELECT term, ontology_uri, class_uri, match_type, matched_text, score FROM best
"""


def dictionary_cte(feed: str, batch_cells: str) -> str:
    """CTEs ending in `dictionary`, `totals`, `ranked`, `dominant` and `valid` for one batch of a
    feed whose profiled cells are `batch_cells`."""
    terms = f"""
SELECT DISTINCT field_value AS term FROM ({batch_cells}) c
WHERE field_value IS NOT NULL AND field_value <> ''
"""
    freqs = f"""
SELECT field_name, field_value, count(*) AS frequency
FROM ({batch_cells}) c
WHERE field_value IS NOT NULL AND field_value <> ''
GROUP BY field_name, field_value
"""
    return f"""
{PHRASES_CTE}, {hits_cte(terms)},
freqs AS ({freqs}),
reference AS (
  SELECT c.class_uri,
         CASE WHEN o.ontology_name IS NULL OR o.ontology_name IN ('', '[]') THEN ''
              ELSE o.ontology_name END AS ontology_name,
         replace(replace(coalesce(c.definitions[1], nullif(c.pref_label, ''), ''), '"', ''),
                 chr(10), ' ') AS description
  FROM concepts c LEFT JOIN ontology_catalog o ON c.ontology_uri = o.ontology_uri
),
dictionary AS (
  SELECT '{feed}' AS feed_name, f.field_name, f.field_value, f.frequency,
         coalesce(r.description, '') AS description, b.match_type AS preferred_type,
         b.matched_text AS preferred_label, b.ontology_uri,
         coalesce(r.ontology_name, '') AS ontology_name, '{{batch}}' AS ts
  FROM freqs f JOIN best b ON f.field_value = b.term
  LEFT JOIN reference r ON b.class_uri = r.class_uri
),
totals AS (
  SELECT field_name, ontology_uri, CAST(sum(frequency) AS BIGINT) AS total_sum
  FROM dictionary GROUP BY field_name, ontology_uri
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY field_name
                                    ORDER BY total_sum DESC, ontology_uri) AS INTEGER) AS rank
  FROM totals
),
dominant AS (SELECT field_name, ontology_uri FROM ranked WHERE rank = 1),
valid AS (
  SELECT DISTINCT d.field_name, d.field_value, d.frequency, d.ts AS processing_dttm
  FROM dictionary d JOIN dominant m
    ON d.field_name = m.field_name AND d.ontology_uri = m.ontology_uri
  WHERE d.preferred_type = 'PREF' AND d.field_value = d.preferred_label
)"""


# The instance dictionary of specimen_valid for one batch, as a CTE named `dictionary`.
DICTIONARY_CTE = dictionary_cte("specimen_valid", SPECIMEN_BATCH_CELLS)
VISIT_DICTIONARY_CTE = dictionary_cte(
    "visit_valid", cells_sql("visit_valid", VISIT_PROFILED, "processing_dttm = '{batch}'")
)

INSTANCE_DICTIONARY_SQL = f"""
WITH {DICTIONARY_CTE}
SELECT * FROM dictionary
"""

ONTOLOGY_TOTALS_SQL = f"""
WITH {DICTIONARY_CTE}
SELECT field_name, ontology_uri, total_sum FROM totals
"""

RANK_ONTOLOGIES_SQL = f"""
WITH {DICTIONARY_CTE}
SELECT field_name, ontology_uri, total_sum, rank FROM ranked
"""

DOMINANT_ONTOLOGY_SQL = f"""
WITH {DICTIONARY_CTE}
SELECT 'specimen_valid' AS feed_name, field_name, ontology_uri, '{{batch}}' AS ts FROM dominant
"""

MATCHED_COLUMNS_SQL = f"""
WITH {DICTIONARY_CTE}
SELECT DISTINCT field_name FROM dictionary
"""

VALID_MATCH_SQL = f"""
WITH {DICTIONARY_CTE}
SELECT field_name, field_value, frequency, processing_dttm FROM valid
"""

PARTIAL_MATCH_SQL = f"""
WITH {DICTIONARY_CTE}
SELECT DISTINCT d.field_name, d.field_value, d.frequency, d.ts AS processing_dttm
FROM dictionary d
WHERE NOT EXISTS (SELECT 1 FROM valid v
                  WHERE v.field_name = d.field_name AND v.field_value = d.field_value)
"""

SYNONYM_MATCH_SQL = f"""
WITH {DICTIONARY_CTE}
SELECT DISTINCT d.field_name, d.field_value, d.frequency, d.ts AS processing_dttm
FROM dictionary d JOIN dominant m
  ON d.field_name = m.field_name AND d.ontology_uri = m.ontology_uri
WHERE d.preferred_type = 'SYN'
"""

CONCEPT_REFERENCE_SQL = r"""
WITH concepts AS (
  SELECT * FROM concept_terms
  QUALIFY row_number() OVER (PARTITION BY class_uri ORDER BY pref_label) = 1
)
SELECT c.class_uri, c.ontology_uri,
       CASE WHEN o.ontology_name IS NULL OR o.ontology_name IN ('', '[]') THEN ''
            ELSE o.ontology_name END AS ontology_name,
       c.pref_label,
       replace(replace(coalesce(c.definitions[1], nullif(c.pref_label, ''), ''), '"', ''),
               chr(10), ' ') AS instance_description,
       coalesce(c.definitions[1], '') AS schema_description,
       coalesce(array_to_string(c.synonyms, ','), '') AS synonyms
FROM concepts c LEFT JOIN ontology_catalog o ON c.ontology_uri = o.ontology_uri
"""

TOP_VALUES_PER_COLUMN_SQL = f"""
SELECT field_name, CAST(rank AS INTEGER) AS rank, field_value, frequency FROM (
  SELECT field_name, field_value, count(*) AS frequency,
         row_number() OVER (PARTITION BY field_name
                            ORDER BY count(*) DESC, field_value) AS rank
  FROM ({SPECIMEN_ALL_CELLS}) c
  WHERE field_value IS NOT NULL AND field_value <> ''
  GROUP BY field_name, field_value
) WHERE rank <= 10
"""

COLUMN_NULL_BLANK_PROFILE_SQL = rf"""
SELECT ts, field_name, count(*) AS rows,
       count(*) FILTER (WHERE field_value IS NULL) AS nulls,
       count(*) FILTER (WHERE field_value = '') AS empties,
       count(*) FILTER (WHERE field_value <> '' AND regexp_full_match(field_value, '\s+')) AS blank_like,
       count(DISTINCT field_value) AS distinct_values
FROM ({SPECIMEN_ALL_CELLS}) c
GROUP BY ts, field_name
"""

REPEATED_ROW_REPORT_SQL = """
WITH per_batch AS (
  SELECT processing_dttm AS ts, count(*) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM specimen_valid s2
                                WHERE s2.processing_dttm = s.processing_dttm)) AS distinct_rows
  FROM specimen_valid s GROUP BY processing_dttm
),
seen AS (SELECT DISTINCT record_id, processing_dttm AS ts FROM specimen_valid),
firsts AS (SELECT record_id, min(CAST(ts AS DOUBLE)) AS first_ts FROM seen GROUP BY record_id),
resent AS (
  SELECT s.ts, count(*) AS resent_records FROM seen s JOIN firsts f USING (record_id)
  WHERE CAST(s.ts AS DOUBLE) > f.first_ts GROUP BY s.ts
)
SELECT p.ts, p.rows, p.distinct_rows, p.rows - p.distinct_rows AS repeated_rows,
       coalesce(r.resent_records, 0) AS resent_records
FROM per_batch p LEFT JOIN resent r USING (ts)
"""

PARTIAL_MATCH_WITH_FALLBACK_SQL = f"""
WITH {VISIT_DICTIONARY_CTE},
partial AS (
  SELECT DISTINCT d.field_name, d.field_value, d.frequency, d.ts AS processing_dttm
  FROM dictionary d
  WHERE NOT EXISTS (SELECT 1 FROM valid v
                    WHERE v.field_name = d.field_name AND v.field_value = d.field_value)
),
fallback AS (
  SELECT DISTINCT d.field_name, d.field_value, d.frequency, d.ts AS processing_dttm
  FROM dictionary d JOIN dominant m
    ON d.field_name = m.field_name AND d.ontology_uri = m.ontology_uri
)
SELECT * FROM partial
UNION ALL
SELECT * FROM fallback WHERE NOT EXISTS (SELECT 1 FROM partial)
"""

SPECIMEN_COLUMNS = [
    "record_id", "subject_code", "accession_no", "specimen_type", "body_site", "diagnosis_text",
    "drug_name", "sample_colour", "clinician_note", "visit_no", "result_value", "site_id",
    "is_fasting", "collected_at", "assay_codes", "lab", "processing_dttm",
]

NAME_TERMS = " UNION ALL ".join(
    f"SELECT '{c}' AS field_name, '{c.replace('_', ' ')}' AS term" for c in SPECIMEN_COLUMNS
)

SCHEMA_DICTIONARY_SQL = f"""
WITH {PHRASES_CTE}, {hits_cte("SELECT DISTINCT term FROM (" + NAME_TERMS + ")")},
names AS ({NAME_TERMS})
SELECT 'specimen_valid' AS feed_name, n.field_name,
       coalesce(c.definitions[1], '') AS description, b.match_type AS preferred_type,
       b.matched_text AS parsed_label, b.ontology_uri, coalesce(c.pref_label, '') AS pref_label,
       coalesce(array_to_string(c.synonyms, ','), '') AS synonyms, '{{batch}}' AS ts
FROM names n JOIN best b ON n.term = b.term
LEFT JOIN concepts c ON b.class_uri = c.class_uri
"""

NO_MATCH_INDICATOR_SQL = f"""
WITH {DICTIONARY_CTE},
matched AS (SELECT DISTINCT field_name FROM dictionary)
SELECT {", ".join(
    f"CASE WHEN '{c}' IN (SELECT field_name FROM matched) THEN NULL ELSE {c} END AS {c}"
    for c in SPECIMEN_COLUMNS
)}
FROM specimen_valid WHERE processing_dttm = '{{batch}}'
"""

PENDING_LOOKUP_KEYS_SQL = f"""
SELECT DISTINCT field_value AS key FROM ({SPECIMEN_BATCH_CELLS}) c
WHERE field_value IS NOT NULL AND field_value <> ''
  AND field_value NOT IN (SELECT key FROM recommender_responses WHERE body IS NOT NULL)
"""

FLAG_COLUMNS_SQL = f"""
WITH {DICTIONARY_CTE},
cols AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS field_name, CAST({i + 1} AS INTEGER) AS position"
    for i, c in enumerate(SPECIMEN_COLUMNS)
)})
SELECT c.field_name, c.position, c.field_name IN (SELECT field_name FROM dictionary) AS matched
FROM cols c
"""

COLUMN_SEMANTIC_COVERAGE_SQL = f"""
WITH {DICTIONARY_CTE},
all_cells AS ({SPECIMEN_BATCH_CELLS}),
base AS (
  SELECT field_name, count(*) AS rows,
         count(*) FILTER (WHERE field_value IS NOT NULL AND field_value <> '') AS nonblank_rows
  FROM all_cells GROUP BY field_name
),
matched AS (
  SELECT d.field_name, sum(d.frequency) AS matched_rows,
         sum(CASE WHEN m.ontology_uri IS NOT NULL THEN d.frequency ELSE 0 END) AS dominant_rows
  FROM dictionary d LEFT JOIN dominant m
    ON d.field_name = m.field_name AND d.ontology_uri = m.ontology_uri
  GROUP BY d.field_name
),
valid_rows AS (SELECT field_name, sum(frequency) AS valid_rows FROM valid GROUP BY field_name)
SELECT b.field_name, b.rows, b.nonblank_rows,
       CAST(coalesce(m.matched_rows, 0) AS BIGINT) AS matched_rows,
       CAST(coalesce(m.dominant_rows, 0) AS BIGINT) AS dominant_rows,
       CAST(coalesce(v.valid_rows, 0) AS BIGINT) AS valid_rows,
       CASE WHEN b.nonblank_rows > 0
            THEN CAST(coalesce(m.matched_rows, 0) AS DOUBLE) / b.nonblank_rows END AS coverage
FROM base b LEFT JOIN matched m USING (field_name) LEFT JOIN valid_rows v USING (field_name)
"""

PARTIAL_ROWS_CTE = r"""
partial_rows AS (
  SELECT d.*, m.ontology_uri AS dominant_uri,
         lower(regexp_replace(d.field_value, '^\s+|\s+$', '', 'g')) AS value_norm,
         lower(regexp_replace(d.preferred_label, '^\s+|\s+$', '', 'g')) AS label_norm
  FROM dictionary d LEFT JOIN dominant m ON d.field_name = m.field_name
  WHERE NOT EXISTS (SELECT 1 FROM valid v
                    WHERE v.field_name = d.field_name AND v.field_value = d.field_value)
)"""

PARTIAL_MATCH_REASONS_SQL = f"""
WITH {DICTIONARY_CTE}, {PARTIAL_ROWS_CTE}
SELECT field_name, field_value, frequency,
       CASE WHEN dominant_uri IS NULL OR ontology_uri <> dominant_uri THEN 'minority_ontology'
            WHEN preferred_type = 'SYN' THEN 'synonym'
            WHEN value_norm = label_norm THEN 'case_or_space'
            ELSE 'inside_longer_text' END AS reason
FROM partial_rows
"""

CASE_VARIANT_VALUES_SQL = f"""
WITH {DICTIONARY_CTE}, {PARTIAL_ROWS_CTE}
SELECT field_name, field_value, preferred_label, frequency FROM partial_rows
WHERE preferred_type = 'PREF' AND ontology_uri = dominant_uri
  AND field_value <> preferred_label AND value_norm = label_norm
"""

CONCEPT_USAGE_SQL = f"""
WITH {PHRASES_CTE}, {hits_cte(ALL_TERMS)},
cells AS (
  SELECT 'specimen_valid' AS feed_name, field_name, field_value FROM ({SPECIMEN_ALL_CELLS}) s
  UNION ALL
  SELECT 'visit_valid' AS feed_name, field_name, field_value FROM ({VISIT_ALL_CELLS}) v
),
used AS (
  SELECT c.feed_name, c.field_name, c.field_value, b.class_uri, b.ontology_uri
  FROM cells c JOIN best b ON c.field_value = b.term
)
SELECT class_uri, ontology_uri, count(*) AS rows, count(DISTINCT field_value) AS distinct_values,
       CAST(count(DISTINCT feed_name || '|' || field_name) AS INTEGER) AS columns
FROM used GROUP BY class_uri, ontology_uri
"""

VOCABULARY_GAP_TERMS_SQL = f"""
WITH {PHRASES_CTE}, {hits_cte(ALL_TERMS)},
hist AS (
  SELECT field_name, field_value, count(*) AS frequency FROM ({SPECIMEN_ALL_CELLS}) c
  WHERE field_value IS NOT NULL AND field_value <> '' GROUP BY field_name, field_value
),
hit_terms AS (SELECT DISTINCT term FROM hits),
qualifying AS (
  SELECT DISTINCT h.field_name FROM hist h JOIN hit_terms t ON h.field_value = t.term
),
gaps AS (
  SELECT h.* FROM hist h
  WHERE h.field_name IN (SELECT field_name FROM qualifying)
    AND h.field_value NOT IN (SELECT term FROM hit_terms)
)
SELECT field_name, CAST(rank AS INTEGER) AS rank, field_value, frequency FROM (
  SELECT *, row_number() OVER (PARTITION BY field_name
                               ORDER BY frequency DESC, field_value) AS rank
  FROM gaps
) WHERE rank <= 20
"""

def latest_bodies_sql(table: str) -> str:
    """Per key, the latest row with a body (ties: greatest body)."""
    return f"""
SELECT key, body FROM {table} WHERE body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, body DESC) = 1
"""


DECODE_ONTOLOGY_NAMES_SQL = f"""
WITH latest AS ({latest_bodies_sql("ontology_responses")}),
named AS (
  SELECT key,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN json_extract_string(body, '$.name') END AS name
  FROM latest
)
SELECT key AS ontology_uri,
       CASE WHEN name IS NULL OR name IN ('', '[]') THEN '' ELSE name END AS ontology_name
FROM named
"""

DECODE_RECOMMENDATIONS_SQL = f"""
WITH latest AS ({latest_bodies_sql("recommender_responses")}),
arrays AS (
  SELECT key, body FROM latest
  WHERE json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0
),
fields AS (
  SELECT key AS term,
         json_extract_string(body, '$[0].ontologies[0]."@id"') AS ontology_uri,
         json_extract_string(body, '$[0].coverageResult.annotations[0].annotatedClass.links.self')
           AS class_uri,
         json_extract_string(body, '$[0].coverageResult.annotations[0].matchType') AS match_type,
         json_extract_string(body, '$[0].coverageResult.annotations[0].text') AS matched_text
  FROM arrays
)
SELECT * FROM fields
WHERE ontology_uri IS NOT NULL AND class_uri IS NOT NULL AND match_type IS NOT NULL
  AND matched_text IS NOT NULL
"""

DECODE_CLASS_DETAILS_SQL = f"""
WITH latest AS ({latest_bodies_sql("class_responses")}),
objects AS (
  SELECT key, body FROM latest WHERE json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT key AS class_uri,
       coalesce(json_extract_string(body, '$.prefLabel'), '') AS pref_label,
       coalesce(CASE WHEN json_type(body, '$.definition') = 'ARRAY'
                     THEN json_extract_string(body, '$.definition[*]') END,
                CAST([] AS VARCHAR[])) AS definitions,
       coalesce(CASE WHEN json_type(body, '$.synonym') = 'ARRAY'
                     THEN json_extract_string(body, '$.synonym[*]') END,
                CAST([] AS VARCHAR[])) AS synonyms
FROM objects
"""

RECOMMENDATION_DECODES = """(
  json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0
  AND json_extract_string(body, '$[0].ontologies[0]."@id"') IS NOT NULL
  AND json_extract_string(body, '$[0].coverageResult.annotations[0].annotatedClass.links.self')
      IS NOT NULL
  AND json_extract_string(body, '$[0].coverageResult.annotations[0].matchType') IS NOT NULL
  AND json_extract_string(body, '$[0].coverageResult.annotations[0].text') IS NOT NULL)"""


def _reason(decodes: str) -> str:
    return f"""CASE WHEN body IS NULL THEN 'failed'
            WHEN NOT json_valid(body) THEN 'unparsable'
            WHEN NOT coalesce({decodes}, FALSE) THEN 'no_content' END"""


QUARANTINE_BAD_RESPONSES_SQL = f"""
SELECT * FROM (
  SELECT 'recommender' AS source, key, fetched_at, {_reason(RECOMMENDATION_DECODES)} AS reason
  FROM recommender_responses
  UNION ALL
  SELECT 'class' AS source, key, fetched_at,
         {_reason("(json_type(body) = 'OBJECT')")} AS reason
  FROM class_responses
  UNION ALL
  SELECT 'ontology' AS source, key, fetched_at, {_reason("TRUE")} AS reason
  FROM ontology_responses
) WHERE reason IS NOT NULL
"""

RESPONSE_FETCH_HEALTH_SQL = f"""
WITH r AS (
  SELECT key, body, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date,
         {_reason(RECOMMENDATION_DECODES)} AS reason
  FROM recommender_responses
)
SELECT fetch_date, count(*) AS fetches, count(DISTINCT key) AS distinct_keys,
       count(*) FILTER (WHERE reason = 'failed') AS failed,
       count(*) FILTER (WHERE reason = 'unparsable') AS unparsable,
       count(*) FILTER (WHERE reason = 'no_content') AS no_content,
       count(*) FILTER (WHERE body = '[]') AS empty_answers,
       count(*) FILTER (WHERE reason IS NULL) AS annotated
FROM r GROUP BY fetch_date
"""

# Job name -> reference SQL; `{batch}` is the batch the job profiles by default.
REFERENCE_SQL = {
    "value_frequencies": VALUE_FREQUENCIES_SQL,
    "nonblank_value_frequencies": NONBLANK_VALUE_FREQUENCIES_SQL,
    "vocabulary_phrases": VOCABULARY_PHRASES_SQL,
    "concept_reference": CONCEPT_REFERENCE_SQL,
    "annotate_terms": ANNOTATE_TERMS_SQL,
    "term_ontology_scores": TERM_ONTOLOGY_SCORES_SQL,
    "best_annotation": BEST_ANNOTATION_SQL,
    "instance_dictionary": INSTANCE_DICTIONARY_SQL,
    "ontology_totals": ONTOLOGY_TOTALS_SQL,
    "rank_ontologies": RANK_ONTOLOGIES_SQL,
    "dominant_ontology": DOMINANT_ONTOLOGY_SQL,
    "matched_columns": MATCHED_COLUMNS_SQL,
    "valid_match_indicator": VALID_MATCH_SQL,
    "partial_match_indicator": PARTIAL_MATCH_SQL,
    "synonym_match_indicator": SYNONYM_MATCH_SQL,
    "partial_match_with_fallback": PARTIAL_MATCH_WITH_FALLBACK_SQL,
    "schema_dictionary": SCHEMA_DICTIONARY_SQL,
    "no_match_indicator": NO_MATCH_INDICATOR_SQL,
    "pending_lookup_keys": PENDING_LOOKUP_KEYS_SQL,
    "flag_columns": FLAG_COLUMNS_SQL,
    "column_semantic_coverage": COLUMN_SEMANTIC_COVERAGE_SQL,
    "partial_match_reasons": PARTIAL_MATCH_REASONS_SQL,
    "case_variant_values": CASE_VARIANT_VALUES_SQL,
    "concept_usage": CONCEPT_USAGE_SQL,
    "vocabulary_gap_terms": VOCABULARY_GAP_TERMS_SQL,
    "decode_ontology_names": DECODE_ONTOLOGY_NAMES_SQL,
    "decode_recommendations": DECODE_RECOMMENDATIONS_SQL,
    "decode_class_details": DECODE_CLASS_DETAILS_SQL,
    "quarantine_bad_responses": QUARANTINE_BAD_RESPONSES_SQL,
    "response_fetch_health": RESPONSE_FETCH_HEALTH_SQL,
    "top_values_per_column": TOP_VALUES_PER_COLUMN_SQL,
    "column_null_blank_profile": COLUMN_NULL_BLANK_PROFILE_SQL,
    "repeated_row_report": REPEATED_ROW_REPORT_SQL,
}


def reference_sql(name: str, batch: str) -> str:
    """The reference query of a job with its batch filled in."""
    return REFERENCE_SQL[name].replace("{batch}", batch).replace("{{batch}}", batch)
