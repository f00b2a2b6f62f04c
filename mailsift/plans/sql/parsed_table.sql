-- The parsed table as stored.
SELECT * FROM parsed_mail
