SELECT seq, cycle_id, meter_id, missing::INT AS missing_required_field,
       bad_voltage::INT AS invalid_voltage, bad_current::INT AS invalid_current,
       bad_energy::INT AS invalid_energy, expected_energy, energy_consistency_error,
       inconsistent::INT AS inconsistent_energy, invalid::INT AS invalid_record
FROM readings
