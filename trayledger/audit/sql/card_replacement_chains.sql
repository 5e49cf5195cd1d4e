WITH RECURSIVE entries AS (FROM {first_register_entries} WHERE card_no <> ''),
ending(card_no, final_card, hops) AS (
    SELECT DISTINCT card, card, 0
    FROM (SELECT unnest([card_no, replaced_by]) AS card FROM entries)
    WHERE card <> '' AND card NOT IN (SELECT card_no FROM entries WHERE replaced_by <> '')
    UNION ALL
    SELECT entries.card_no, final_card, hops + 1
    FROM entries JOIN ending ON entries.replaced_by = ending.card_no
)
SELECT card_no, final_card, hops, final_card IS NULL AS looped
FROM entries LEFT JOIN ending USING (card_no)
