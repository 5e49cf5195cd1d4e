-- The months whose corrected sheet is valid.
WITH tariff_sheet AS (FROM tariff_revisions)
SELECT period FROM tariff_sheet EXCEPT SELECT period FROM {validate_tariff_sheets}
