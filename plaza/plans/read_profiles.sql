-- Profile rows reduced to the four report fields.
SELECT user_id, first_name, last_name, address FROM profiles
