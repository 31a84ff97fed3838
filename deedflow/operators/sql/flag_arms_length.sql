WITH {validated}
SELECT serial_number, non_use_code, is_arms_length FROM validated
