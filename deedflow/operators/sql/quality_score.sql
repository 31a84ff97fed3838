WITH {validated}
SELECT serial_number, data_quality_score FROM validated
