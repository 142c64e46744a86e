"""Reference views in DuckDB SQL over the input tables, shared by the jobs' reference SQL.

They state the same rules as the Spark jobs, independently of the Spark code, so tests can
compare the two.  ``with_views`` prefixes a query with the views it needs, in dependency order.
"""

from __future__ import annotations


# White space as Java's Unicode-aware \s sees it.
_WS = r"[\s\p{Z}\x{0B}\x{85}]"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

REFERENCE_VIEWS: dict[str, tuple[list[str], str]] = {
    "rep_base": (
        [],
        f"""rep_base AS (
  SELECT report_id, device_id, submitted_at, received_at,
    latitude AS raw_latitude, longitude AS raw_longitude,
    regexp_replace(latitude, '^{_WS}+|{_WS}+$', '', 'g') AS lat_t,
    regexp_replace(longitude, '^{_WS}+|{_WS}+$', '', 'g') AS lon_t,
    coalesce(submitted_at, received_at) AS ts,
    CAST(timezone('UTC', coalesce(submitted_at, received_at)) AS DATE) AS report_date,
    coalesce(description, '') AS description,
    CASE WHEN native_language IS NULL OR native_language = '' THEN 'English' ELSE native_language END AS native_language,
    CASE WHEN explicit_crop_type IS NULL OR explicit_crop_type = '' THEN 'Unknown' ELSE explicit_crop_type END AS explicit_crop_type,
    crop_image_name, soil_image_name,
    attr_1, attr_2, attr_3, attr_4, attr_5, attr_6, attr_7, attr_8, attr_9, attr_10, attr_35
  FROM (SELECT DISTINCT * FROM field_reports) d
)""",
    ),
    "rep": (
        ["rep_base"],
        f"""rep_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(lat_t, '{_DECIMAL}') AND isfinite(TRY_CAST(lat_t AS DOUBLE)) THEN TRY_CAST(lat_t AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(lon_t, '{_DECIMAL}') AND isfinite(TRY_CAST(lon_t AS DOUBLE)) THEN TRY_CAST(lon_t AS DOUBLE) END AS longitude,
    CASE WHEN crop_image_name IS NOT NULL AND crop_image_name <> '' THEN CAST(report_id AS VARCHAR) || '/crop_'
      || strftime(timezone('UTC', ts), '%Y%m%d%H%M%S') || '.' || string_split(crop_image_name, '.')[-1] END AS crop_image_path,
    CASE WHEN soil_image_name IS NOT NULL AND soil_image_name <> '' THEN CAST(report_id AS VARCHAR) || '/soil_'
      || strftime(timezone('UTC', ts), '%Y%m%d%H%M%S') || '.' || string_split(soil_image_name, '.')[-1] END AS soil_image_path
  FROM rep_base
),
rep AS (
  SELECT *,
    CASE WHEN raw_latitude IS NULL OR lat_t = '' OR raw_longitude IS NULL OR lon_t = '' THEN 'missing coordinates'
         WHEN latitude IS NULL OR longitude IS NULL THEN 'invalid coordinates' END AS error,
    CASE WHEN lower(explicit_crop_type) NOT IN ('unknown', 'other', '') THEN lower(explicit_crop_type)
         WHEN contains(lower(description), 'cotton') OR contains(lower(coalesce(crop_image_path, '')), 'cotton') THEN 'cotton'
         WHEN contains(lower(description), 'wheat') OR contains(lower(coalesce(crop_image_path, '')), 'wheat') THEN 'wheat'
         WHEN contains(lower(description), 'rice') OR contains(lower(coalesce(crop_image_path, '')), 'rice') THEN 'rice'
         WHEN contains(lower(description), 'tomato') OR contains(lower(coalesce(crop_image_path, '')), 'tomato') THEN 'tomato'
         ELSE 'soybean' END AS crop_type,
    CASE WHEN soil_image_name IS NOT NULL AND soil_image_name <> '' THEN 'black soil' ELSE 'alluvial' END AS soil_type,
    CASE lower(regexp_extract(native_language, '[^\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+'))
      WHEN 'hindi' THEN 'hi' WHEN 'marathi' THEN 'mr' WHEN 'telugu' THEN 'te' WHEN 'tamil' THEN 'ta'
      WHEN 'gujarati' THEN 'gu' WHEN 'spanish' THEN 'es' ELSE 'en' END AS lang_code,
    CAST(floor(latitude / 0.25) AS BIGINT) AS cell_lat,
    CAST(floor(longitude / 0.25) AS BIGINT) AS cell_lon
  FROM rep_parsed
)""".replace("{{", "{").replace("}}", "}"),
    ),
    "crops": (
        [],
        """cfg AS (SELECT body FROM crop_config ORDER BY published_at DESC, version DESC LIMIT 1),
crops AS (
  SELECT DISTINCT lower(c) AS crop FROM (
    SELECT unnest(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
      THEN coalesce(json_extract_string(body, '$.supported_crops[*]'), CAST([] AS VARCHAR[]))
      ELSE ['soybean', 'soya bean', 'soybeans'] END) AS c FROM cfg) x
  WHERE c IS NOT NULL
)""",
    ),
    "routed": (
        ["rep", "crops"],
        """routed AS (
  SELECT rep.*, crops.crop IS NOT NULL AS is_supported
  FROM rep LEFT JOIN crops ON rep.crop_type = crops.crop
  WHERE rep.error IS NULL
)""",
    ),
    "obs": (
        [],
        """obs AS (
  SELECT obs_id, observed_at, latitude, longitude,
    CAST(floor(latitude / 0.25) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.25) AS BIGINT) AS cell_lon,
    CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload, '$.current.temperature_2m') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
      THEN CAST(json_extract(payload, '$.current.temperature_2m') AS DOUBLE) END END AS temperature,
    CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload, '$.current.relative_humidity_2m') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
      THEN CAST(json_extract(payload, '$.current.relative_humidity_2m') AS DOUBLE) END END AS humidity
  FROM (SELECT DISTINCT obs_id, observed_at, latitude, longitude, payload FROM weather_obs) w
)""",
    ),
    "enriched": (
        ["routed", "obs"],
        """cand AS (
  SELECT r.report_id, o.obs_id, o.temperature, o.humidity,
    row_number() OVER (PARTITION BY r.report_id ORDER BY o.observed_at DESC, o.obs_id DESC) AS rn
  FROM routed r JOIN obs o ON o.cell_lat = r.cell_lat AND o.cell_lon = r.cell_lon
    AND o.observed_at <= r.ts AND o.observed_at >= r.ts - INTERVAL 3 HOUR
),
enriched AS (
  SELECT r.*, c.obs_id, c.temperature, c.humidity
  FROM routed r LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c ON c.report_id = r.report_id
)""",
    ),
    "scores": (
        [],
        """scores_aligned AS (
  SELECT *, CASE WHEN probs IS NOT NULL AND len(probs) = len(classes)
    THEN list_transform(range(19), lambda c: coalesce(probs[list_position(classes, CAST(c AS INTEGER))], 0.0)) END AS aligned,
    coalesce(probs IS NOT NULL AND len(probs) = len(classes) AND NOT list_bool_or(list_transform(probs, lambda x: isnan(x))), false) AS valid
  FROM model_scores
),
scores_top AS (
  SELECT *, CASE WHEN aligned IS NOT NULL AND NOT list_bool_or(list_transform(aligned, lambda x: isnan(x))) THEN list_max(aligned) END AS probability
  FROM scores_aligned
),
scores AS (
  SELECT *, CAST(list_position(aligned, probability) - 1 AS INTEGER) AS class_id,
    CASE WHEN probability IS NULL OR isnan(probability) THEN 'Unknown' WHEN probability < 0.4 THEN 'Low'
         WHEN probability < 0.7 THEN 'Medium' ELSE 'High' END AS risk_level
  FROM scores_top
)""",
    ),
    "classes": (
        [],
        """classes AS (SELECT class_id, any_value(disease) AS disease FROM disease_classes GROUP BY class_id)""",
    ),
    "templates": (
        [],
        """tpl AS (SELECT template_key, lang_code, any_value(template) AS template FROM advice_templates GROUP BY ALL)""",
    ),
    "diag_scored": (
        ["enriched", "scores", "classes", "templates"],
        """latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY scored_at DESC, score_id DESC) AS rn FROM scores) s
  WHERE rn = 1
),
scored AS (
  SELECT e.*, CASE WHEN l.valid THEN l.probability END AS score_p,
    CASE WHEN l.valid THEN coalesce(c.disease, 'Class_' || CAST(l.class_id AS VARCHAR)) END AS score_d,
    l.model_version
  FROM enriched e LEFT JOIN latest l ON l.report_id = e.report_id LEFT JOIN classes c ON c.class_id = l.class_id
),
diag1 AS (
  SELECT *,
    CASE WHEN NOT is_supported THEN 'Unknown (Model untrained on ' || crop_type || ')'
         WHEN score_p IS NOT NULL THEN score_d ELSE 'Error: Model not loaded' END AS predicted_disease,
    CASE WHEN NOT is_supported THEN 0.0 WHEN score_p IS NOT NULL THEN score_p ELSE 0.0 END AS probability,
    CASE WHEN NOT is_supported THEN 'Fallback Estimate' WHEN score_p IS NULL THEN 'Unknown'
         WHEN isnan(score_p) THEN 'Unknown' WHEN score_p < 0.4 THEN 'Low' WHEN score_p < 0.7 THEN 'Medium' ELSE 'High' END AS risk_level
  FROM scored
),
diag2 AS (
  SELECT *, CASE WHEN NOT is_supported THEN 'fallback' WHEN risk_level = 'High' THEN 'high'
    WHEN risk_level = 'Medium' THEN 'medium' WHEN risk_level = 'Low' THEN 'low' END AS template_key
  FROM diag1
),
diag3 AS (
  SELECT d.*, coalesce(t1.template, t2.template) AS template,
    CASE WHEN t1.template IS NOT NULL THEN d.lang_code WHEN t2.template IS NOT NULL THEN 'en' END AS advice_lang,
    CASE WHEN d.temperature IS NULL THEN 'N/A' ELSE printf('%.1f', floor(d.temperature * 10 + 0.5) / 10) END AS temperature_text,
    CASE WHEN d.humidity IS NULL THEN 'N/A' ELSE CAST(CAST(floor(d.humidity + 0.5) AS BIGINT) AS VARCHAR) END AS humidity_text
  FROM diag2 d
  LEFT JOIN tpl t1 ON t1.template_key = d.template_key AND t1.lang_code = d.lang_code
  LEFT JOIN tpl t2 ON t2.template_key = d.template_key AND t2.lang_code = 'en'
),
diag AS (
  SELECT *,
    CASE WHEN template IS NULL THEN NULL ELSE array_to_string(list_transform(
      range(1, len(string_split_regex(template, '\\{(disease|temperature|humidity|crop|description)\\}')) + 1),
      lambda i: string_split_regex(template, '\\{(disease|temperature|humidity|crop|description)\\}')[i] || coalesce(
        CASE regexp_extract_all(template, '\\{(disease|temperature|humidity|crop|description)\\}', 1)[i]
          WHEN 'disease' THEN CASE WHEN template_key = 'fallback' THEN '{disease}' ELSE predicted_disease END
          WHEN 'temperature' THEN CASE WHEN template_key = 'fallback' THEN '{temperature}' ELSE temperature_text END
          WHEN 'humidity' THEN CASE WHEN template_key = 'fallback' THEN '{humidity}' ELSE humidity_text END
          WHEN 'crop' THEN CASE WHEN template_key = 'fallback' THEN crop_type ELSE '{crop}' END
          WHEN 'description' THEN CASE WHEN template_key = 'fallback' THEN description ELSE '{description}' END
        END, '')), '') END AS llm_recommendations
  FROM diag3
)""",
    ),
    "diag_plain": (
        ["enriched", "templates"],
        """scored AS (
  SELECT e.*, CAST(NULL AS DOUBLE) AS score_p, CAST(NULL AS VARCHAR) AS score_d, CAST(NULL AS VARCHAR) AS model_version
  FROM enriched e
),
diag1 AS (
  SELECT *,
    CASE WHEN NOT is_supported THEN 'Unknown (Model untrained on ' || crop_type || ')'
         WHEN score_p IS NOT NULL THEN score_d ELSE 'Error: Model not loaded' END AS predicted_disease,
    CASE WHEN NOT is_supported THEN 0.0 WHEN score_p IS NOT NULL THEN score_p ELSE 0.0 END AS probability,
    CASE WHEN NOT is_supported THEN 'Fallback Estimate' WHEN score_p IS NULL THEN 'Unknown'
         WHEN isnan(score_p) THEN 'Unknown' WHEN score_p < 0.4 THEN 'Low' WHEN score_p < 0.7 THEN 'Medium' ELSE 'High' END AS risk_level
  FROM scored
),
diag2 AS (
  SELECT *, CASE WHEN NOT is_supported THEN 'fallback' WHEN risk_level = 'High' THEN 'high'
    WHEN risk_level = 'Medium' THEN 'medium' WHEN risk_level = 'Low' THEN 'low' END AS template_key
  FROM diag1
),
diag3 AS (
  SELECT d.*, coalesce(t1.template, t2.template) AS template,
    CASE WHEN t1.template IS NOT NULL THEN d.lang_code WHEN t2.template IS NOT NULL THEN 'en' END AS advice_lang,
    CASE WHEN d.temperature IS NULL THEN 'N/A' ELSE printf('%.1f', floor(d.temperature * 10 + 0.5) / 10) END AS temperature_text,
    CASE WHEN d.humidity IS NULL THEN 'N/A' ELSE CAST(CAST(floor(d.humidity + 0.5) AS BIGINT) AS VARCHAR) END AS humidity_text
  FROM diag2 d
  LEFT JOIN tpl t1 ON t1.template_key = d.template_key AND t1.lang_code = d.lang_code
  LEFT JOIN tpl t2 ON t2.template_key = d.template_key AND t2.lang_code = 'en'
),
diag AS (
  SELECT *,
    CASE WHEN template IS NULL THEN NULL ELSE array_to_string(list_transform(
      range(1, len(string_split_regex(template, '\\{(disease|temperature|humidity|crop|description)\\}')) + 1),
      lambda i: string_split_regex(template, '\\{(disease|temperature|humidity|crop|description)\\}')[i] || coalesce(
        CASE regexp_extract_all(template, '\\{(disease|temperature|humidity|crop|description)\\}', 1)[i]
          WHEN 'disease' THEN CASE WHEN template_key = 'fallback' THEN '{disease}' ELSE predicted_disease END
          WHEN 'temperature' THEN CASE WHEN template_key = 'fallback' THEN '{temperature}' ELSE temperature_text END
          WHEN 'humidity' THEN CASE WHEN template_key = 'fallback' THEN '{humidity}' ELSE humidity_text END
          WHEN 'crop' THEN CASE WHEN template_key = 'fallback' THEN crop_type ELSE '{crop}' END
          WHEN 'description' THEN CASE WHEN template_key = 'fallback' THEN description ELSE '{description}' END
        END, '')), '') END AS llm_recommendations
  FROM diag3
)""",
    ),
}


def with_views(body: str, *views: str) -> str:
    """``body`` prefixed with the reference views it needs (and theirs), in dependency order."""
    ordered: list[str] = []

    def add(v: str) -> None:
        if v in ordered:
            return
        for dep in REFERENCE_VIEWS[v][0]:
            add(dep)
        ordered.append(v)

    for v in views:
        add(v)
    return "WITH " + ",\n".join(REFERENCE_VIEWS[v][1] for v in ordered) + "\n" + body
