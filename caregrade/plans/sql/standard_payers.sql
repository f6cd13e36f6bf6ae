-- The standard payer groups, as one list.
SELECT ['001', '003', '005', '524', 'MLP', 'UPG'] AS codes
