WITH RECURSIVE shown AS (
    SELECT DISTINCT a.userid AS a, b.userid AS b
    FROM {load_swipes} JOIN members a ON a.badgenumber = pin JOIN members b ON b.cardno = card_no
    WHERE pin <> '' AND card_no <> ''
), links AS (
    SELECT a, b FROM (
        SELECT a, b FROM shown
        UNION SELECT b, a FROM shown
        UNION SELECT a.userid, b.userid FROM members a JOIN members b USING (badgenumber)
              WHERE badgenumber <> ''
        UNION SELECT a.userid, b.userid FROM members a JOIN members b USING (cardno)
              WHERE cardno <> ''
    )
), reach(userid, other) AS (
    SELECT userid, userid FROM members
    UNION
    SELECT userid, b FROM reach JOIN links ON a = other
), clustered AS (SELECT userid, min(other) AS cluster_id FROM reach GROUP BY userid)
SELECT userid, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       count(DISTINCT nullif(ophone, '')) OVER (PARTITION BY cluster_id) AS accounts
FROM clustered JOIN members USING (userid)
