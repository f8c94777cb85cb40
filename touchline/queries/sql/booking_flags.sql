SELECT key_id, match_id, team_id, team_code, team_name, match_date, minute_regulation, yellow_card,
       red_card, second_yellow_card, sending_off, year(match_date)::INT AS year,
       (yellow_card = 1 IS TRUE)::INT AS is_yellow_card,
       (1 IN (red_card, second_yellow_card) IS TRUE)::INT AS is_red_card,
       (red_card = 1 IS TRUE)::INT AS is_direct_red,
       (second_yellow_card = 1 IS TRUE)::INT AS is_indirect_red,
       (sending_off = 1 IS TRUE)::INT AS is_sending_off,
       (minute_regulation <= 30 IS TRUE)::INT AS is_early_booking,
       (minute_regulation >= 75 IS TRUE)::INT AS is_late_booking
FROM bookings
