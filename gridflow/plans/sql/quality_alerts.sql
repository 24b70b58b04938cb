SELECT cycle_id, alert_type, message, quality_score
FROM cycle_quality, LATERAL (VALUES
    ('missing_values', missing_values_count > 0, 'Some readings lack a required field.'),
    ('invalid_voltage', invalid_voltage_count > 0, 'Some readings have an implausible voltage.'),
    ('invalid_current', invalid_current_count > 0, 'Some readings have an implausible current.'),
    ('invalid_energy', invalid_energy_count > 0, 'Some readings have an implausible energy.'),
    ('inconsistent_energy', inconsistent_energy_count > 0,
     'In some readings the energy does not follow from voltage and current.'),
    ('duplicates', duplicate_count > 0, 'The cycle has more readings than meters.'),
    ('district_coverage', missing_districts_count > 0, 'Some districts have not been heard from.'),
    ('low_quality_score', quality_score < 95, 'Fewer than 95% of the readings pass every check.')
) rules(alert_type, fires, message)
WHERE origin = 'stored' AND fires
