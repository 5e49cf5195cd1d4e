SELECT card_no, first_time, last_time, records FROM {card_visits}
