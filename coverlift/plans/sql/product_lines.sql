-- The six lines, as the client table names them.
SELECT unnest(['perm', 'term', 'ntl', 'dis_inc', 'fa', 'va']) AS line
