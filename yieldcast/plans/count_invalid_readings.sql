-- Field readings the scoring drops as invalid, and those it keeps.
WITH
raw AS (
  SELECT msg_partition, msg_offset,
         regexp_replace(decode(value), ':\s*NaN(\s*[,}])', ': "~nan~"\1', 'g') AS j
  FROM field_readings
),
obj AS (
  SELECT msg_partition, msg_offset,
         CASE WHEN j IS NOT NULL AND json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS j
  FROM raw
),
parsed AS (
  SELECT msg_partition, msg_offset,
         CASE WHEN json_type(j, '$.year') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.year') AS INTEGER) END AS year,
         json_extract_string(j, '$.crop') AS crop,
         CASE WHEN json_type(j, '$.area') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.area') AS DOUBLE) WHEN json_type(j, '$.area') = 'VARCHAR' AND json_extract_string(j, '$.area') = '~nan~' THEN 'NaN'::DOUBLE END AS area,
         CASE WHEN json_type(j, '$.production') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.production') AS DOUBLE) WHEN json_type(j, '$.production') = 'VARCHAR' AND json_extract_string(j, '$.production') = '~nan~' THEN 'NaN'::DOUBLE END AS production,
         CASE WHEN json_type(j, '$.annual_rainfall') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.annual_rainfall') AS DOUBLE) WHEN json_type(j, '$.annual_rainfall') = 'VARCHAR' AND json_extract_string(j, '$.annual_rainfall') = '~nan~' THEN 'NaN'::DOUBLE END AS annual_rainfall,
         CASE WHEN json_type(j, '$.kharif_rainfall') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.kharif_rainfall') AS DOUBLE) WHEN json_type(j, '$.kharif_rainfall') = 'VARCHAR' AND json_extract_string(j, '$.kharif_rainfall') = '~nan~' THEN 'NaN'::DOUBLE END AS kharif_rainfall,
         CASE WHEN json_type(j, '$.soil_moisture_index') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.soil_moisture_index') AS DOUBLE) WHEN json_type(j, '$.soil_moisture_index') = 'VARCHAR' AND json_extract_string(j, '$.soil_moisture_index') = '~nan~' THEN 'NaN'::DOUBLE END AS soil_moisture_index,
         CASE WHEN json_type(j, '$.soil_quality_index') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.soil_quality_index') AS DOUBLE) WHEN json_type(j, '$.soil_quality_index') = 'VARCHAR' AND json_extract_string(j, '$.soil_quality_index') = '~nan~' THEN 'NaN'::DOUBLE END AS soil_quality_index
  FROM obj
)
SELECT count(*) FILTER (WHERE NOT (year IS NOT NULL AND area IS NOT NULL AND NOT isnan(area) AND production IS NOT NULL AND NOT isnan(production) AND annual_rainfall IS NOT NULL AND NOT isnan(annual_rainfall) AND kharif_rainfall IS NOT NULL AND NOT isnan(kharif_rainfall) AND soil_moisture_index IS NOT NULL AND NOT isnan(soil_moisture_index) AND soil_quality_index IS NOT NULL AND NOT isnan(soil_quality_index))) AS invalid_messages, count(*) FILTER (WHERE year IS NOT NULL AND area IS NOT NULL AND NOT isnan(area) AND production IS NOT NULL AND NOT isnan(production) AND annual_rainfall IS NOT NULL AND NOT isnan(annual_rainfall) AND kharif_rainfall IS NOT NULL AND NOT isnan(kharif_rainfall) AND soil_moisture_index IS NOT NULL AND NOT isnan(soil_moisture_index) AND soil_quality_index IS NOT NULL AND NOT isnan(soil_quality_index)) AS valid_messages FROM parsed
