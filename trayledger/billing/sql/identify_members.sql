SELECT period, id, userid,
       CASE WHEN badgenumber = pin AND cardno = card_no THEN 'both'
            WHEN badgenumber = pin THEN 'pin'
            WHEN cardno = card_no THEN 'card'
            ELSE 'none' END AS matched_by,
       named
FROM {swipe_members}
