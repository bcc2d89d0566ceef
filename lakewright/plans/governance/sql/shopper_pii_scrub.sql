SELECT * REPLACE (
    'Scrubbed Name' AS full_name, 'scrubbed_email@example.com' AS email, 'Scrubbed Address' AS address,
    'Scrubbed Phone' AS phone_number, 'Scrubbed SSN' AS ssn)
FROM shoppers
