WITH unlisted AS (
    SELECT DISTINCT id, pin, card_no FROM swipe_log ANTI JOIN members ON cardno = card_no
    WHERE card_no <> ''
), tally AS (
    SELECT card_no, userid, count(*) AS votes
    FROM unlisted JOIN members ON badgenumber = pin AND pin <> ''
    GROUP BY ALL
)
SELECT card_no, userid, votes, count(*) OVER (PARTITION BY card_no) AS candidates, records
FROM tally JOIN (SELECT card_no, count(*) AS records FROM unlisted GROUP BY ALL) USING (card_no)
QUALIFY row_number() OVER (PARTITION BY card_no ORDER BY votes DESC, userid) = 1
