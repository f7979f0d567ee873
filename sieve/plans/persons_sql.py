"""Reference SQL (DuckDB dialect) for person routing, used by the tests."""

ROUTE_PERSON_RECORDS_SQL = """
SELECT pk, first_name AS first_name, last_name_surname AS last_name,
  date_of_birth AS birth_date, ssn AS ssn
FROM person_records
"""

PERSON_DI_SPLIT_SQL = """
SELECT pk, email_address, ccn_visa_master_card_amex, cvv, expiration_date, address, iban,
  bank_account_number, routing_number, patients_mrn, weight, height
FROM person_records
"""
