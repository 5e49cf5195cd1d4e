-- Each swipe with every member that matches by pin or by card, or with nulls if none does.
WITH s AS {timed_swipes}, pairs AS (
    SELECT id, userid FROM s JOIN members ON badgenumber = pin
    UNION
    SELECT id, userid FROM s JOIN members ON cardno = card_no
)
SELECT s.*, members.*, coalesce(name, '') || coalesce(lastname, '') <> '' AS named
FROM s LEFT JOIN pairs USING (id) LEFT JOIN members ON members.userid = pairs.userid
