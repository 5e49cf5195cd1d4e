-- Cards that differ in one place agree in their first half or in their second.
WITH unlisted AS (
    SELECT card_no, count(*) AS swipes
    FROM {load_swipes} ANTI JOIN members ON cardno = card_no
    WHERE card_no <> ''
    GROUP BY card_no
), near AS (
    FROM unlisted JOIN members ON card_no[:length(card_no) // 2] = cardno[:length(cardno) // 2]
    UNION
    FROM unlisted JOIN members
        ON card_no[length(card_no) // 2 + 1:] = cardno[length(cardno) // 2 + 1:]
), compared AS (
    SELECT *, [i FOR i IN generate_series(1, length(cardno)) IF card_no[i] <> cardno[i]] AS places
    FROM near
    WHERE length(card_no) = length(cardno)
)
SELECT card_no, userid, cardno, places[1]::INTEGER AS position, swipes
FROM compared
WHERE len(places) = 1
