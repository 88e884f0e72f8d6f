-- One row per holding and rider.
SELECT * FROM riders
