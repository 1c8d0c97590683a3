WITH numbers AS (SELECT crop_year, area_ha, production_kg, yield_kgha FROM ({finite_harvests}))
SELECT * FROM ({described_numbers})
