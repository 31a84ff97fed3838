WITH {validated}
SELECT serial_number, is_valid_sale FROM validated
