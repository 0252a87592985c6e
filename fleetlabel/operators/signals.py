"""Signal dictionary and decoding of raw heartbeats into named columns.

A raw heartbeat holds 25 coded top-level fields and three signal maps: ``h70`` (states and
identifiers ``pc1..pc31``), ``h71`` (numeric signals ``pn1..pn53``) and ``h72`` (numeric
signals ``pi1..pi32``).  Decoding is one projection: top-level fields are renamed and map
entries are read by key (a missing key gives NULL).  No value is cast or converted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Signal:
    field: str          # raw column
    key: str | None     # map key, or None for a top-level field
    name: str           # decoded column name
    legacy: str | None = None   # name in the legacy 128-field layout, when it differs


# The signal dictionary in decoded-column order: field, map key, column name, legacy name.
SIGNALS: tuple[Signal, ...] = (
    Signal("h5", None, "Telematics_Partner_Name"),
    Signal("h6", None, "Occurrence_Date_Time"),
    Signal("h30", None, "TSP_NAME"),
    Signal("h43", None, "Equipment_ID"),
    Signal("h44", None, "VIN"),
    Signal("h53", None, "Telematics_Box_ID"),
    Signal("h54", None, "Telematics_Box_Hardware_Variant"),
    Signal("h55", None, "Telematics_Box_Software_Version"),
    Signal("h56", None, "Latitude"),
    Signal("h57", None, "Longitude"),
    Signal("h58", None, "Altitude"),
    Signal("h59", None, "Direction_Heading"),
    Signal("h60", None, "Direction_Heading_Orientation"),
    Signal("h62", None, "Direction_Heading_Degree"),
    Signal("h63", None, "GPS_Vehicle_Speed"),
    Signal("h64", None, "Engine_Serial_Number"),
    Signal("h70", "pc1", "AC_High_Pressure_Fan_Switch", "A/C_High_Pressure_Fan_Switch"),
    Signal("h70", "pc2", "Brake_Switch"),
    Signal("h70", "pc3", "Clutch_Switch"),
    Signal("h70", "pc4", "Cruise_Control_Enable_Switch"),
    Signal("h70", "pc5", "Parking_Brake_Switch"),
    Signal("h70", "pc6", "PTO_Governor_State"),
    Signal("h70", "pc7", "Water_In_Fuel_Indicator_1"),
    Signal("h70", "pc8", "Calibration_Identification"),
    Signal("h70", "pc9", "Calibration_Verification_Number"),
    Signal("h70", "pc10", "Number_of_Software_Identification_Fields"),
    Signal("h70", "pc11", "Software_Identification"),
    Signal("h70", "pc12", "Make"),
    Signal("h70", "pc13", "Model"),
    Signal("h70", "pc14", "Unit_Number_Power_Unit", "Unit_Number_(Power_Unit)"),
    Signal("h70", "pc15", "Engine_Operating_State"),
    Signal("h70", "pc16", "Engine_Torque_Mode"),
    Signal("h70", "pc17", "Engine_Amber_Warning_Lamp_Command"),
    Signal("h70", "pc18", "Engine_Red_Stop_Lamp_Command"),
    Signal("h70", "pc19", "OBD_Malfunction_Indicator_Lamp_Command"),
    Signal("h70", "pc20", "Aftertreatment_1_Intake_Dew_Point"),
    Signal("h70", "pc21", "Aftertreatment_1_Exhaust_Dew_Point"),
    Signal("h70", "pc22", "Accelerator_Interlock_Switch"),
    Signal("h70", "pc23", "DPF_Thermal_Management_Active"),
    Signal("h70", "pc24", "Cruise_Control_Active"),
    Signal("h70", "pc25", "Fan_Drive_State"),
    Signal("h70", "pc26", "Diesel_Particulate_Filter_Status"),
    Signal("h70", "pc27", "SCR_Thermal_Management_Active"),
    Signal("h70", "pc28", "Aftertreatment_1_SCR_System_State"),
    Signal("h70", "pc29", "Aftertreatment_SCR_Operator_Inducement_Severity"),
    Signal("h70", "pc30", "Diesel_Particulate_Filter_Regeneration_Inhibit_Switch"),
    Signal("h70", "pc31", "Diesel_Particulate_Filter_Regeneration_Force_Switch"),
    Signal("h71", "pn1", "Accelerator_Pedal_Position_1"),
    Signal("h71", "pn2", "Aftertreatment_1_Diesel_Exhaust_Fluid_Tank_Level"),
    Signal("h71", "pn3", "Aftertreatment_1_Outlet_NOx_1"),
    Signal("h71", "pn4", "Aftertreatment_1_SCR_Intake_Temperature"),
    Signal("h71", "pn5", "Aftertreatment_1_SCR_Outlet_Temperature"),
    Signal("h71", "pn6", "Ambient_Air_Temperature"),
    Signal("h71", "pn7", "Barometric_Pressure"),
    Signal("h71", "pn8", "Battery_Potential_Power_Input_1", "Battery_Potential_/_Power_Input_1"),
    Signal("h71", "pn9", "Commanded_Engine_Fuel_Rail_Pressure"),
    Signal("h71", "pn10", "Engine_Coolant_Level_1"),
    Signal("h71", "pn11", "Engine_Fuel_Rate"),
    Signal("h71", "pn12", "Engine_Oil_Temperature_1"),
    Signal("h71", "pn13", "Engine_Speed"),
    Signal("h71", "pn14", "Engine_Total_Fuel_Used"),
    Signal("h71", "pn15", "Engine_Total_Hours_of_Operation"),
    Signal("h71", "pn16", "Total_ECU_Run_Time"),
    Signal("h71", "pn17", "Wheel_Based_Vehicle_Speed", "Wheel-Based_Vehicle_Speed"),
    Signal("h71", "pn18", "Actual_Engine_Percent_Torque_Fractional", "Actual_Engine_-_Percent_Torque_(Fractional)"),
    Signal("h71", "pn19", "Actual_Maximum_Available_Engine_Percent_Torque", "Actual_Maximum_Available_Engine_-_Percent_Torque"),
    Signal("h71", "pn20", "Engine_Derate_Request"),
    Signal("h71", "pn21", "Engine_Fan_1_Requested_Percent_Speed"),
    Signal("h71", "pn22", "Engine_Total_Idle_Fuel_Used"),
    Signal("h71", "pn23", "Engine_Total_Idle_Hours"),
    Signal("h71", "pn24", "Engine_Trip_Fuel"),
    Signal("h71", "pn25", "Fan_Speed"),
    Signal("h71", "pn26", "Aftertreatment_1_Diesel_Exhaust_Fluid_Tank_Heater"),
    Signal("h71", "pn27", "Engine_Exhaust_Gas_Recirculation_1_Mass_Flow_Rate"),
    Signal("h71", "pn28", "Engine_Intake_Air_Mass_Flow_Rate"),
    Signal("h71", "pn29", "Transmission_Actual_Gear_Ratio"),
    Signal("h71", "pn30", "Engine_Throttle_Valve_1_Position_1"),
    Signal("h71", "pn31", "Aftertreatment_1_Diesel_Oxidation_Catalyst_Intake_Gas_Temperature"),
    Signal("h71", "pn32", "Aftertreatment_1_SCR_Conversion_Efficiency"),
    Signal("h71", "pn33", "Diesel_Particulate_Filter_1_Ash_Load_Percent"),
    Signal("h71", "pn34", "Aftertreatment_1_Diesel_Particulate_Filter_Intake_Gas_Temperature"),
    Signal("h71", "pn35", "Aftertreatment_1_Diesel_Particulate_Filter_Outlet_Gas_Temperature"),
    Signal("h71", "pn36", "Diesel_Particulate_Filter_Outlet_Pressure_1"),
    Signal("h71", "pn37", "Aftertreatment_1_SCR_Intake_Nox_1"),
    Signal("h71", "pn38", "Aftertreatment_1_Diesel_Particulate_Filter_Differential_Pressure"),
    Signal("h71", "pn39", "Aftertreatment_1_Diesel_Exhaust_Fluid_Actual_Quantity_of_Integrator"),
    Signal("h71", "pn40", "Engine_Exhaust_Bank_1_Pressure_Regulator_Position"),
    Signal("h71", "pn41", "Engine_Exhaust_Manifold_Bank_1_Flow_Balance_Valve_Actuator_Control"),
    Signal("h71", "pn42", "Diesel_Particulate_Filter_1_Soot_Density"),
    Signal("h71", "pn43", "Aftertreatment_1_Total_Fuel_Used"),
    Signal("h71", "pn44", "Aftertreatment_1_Diesel_Exhaust_Fluid_Concentration"),
    Signal("h72", "pi1", "Actual_Engine_Percent_Torque", "Actual_Engine_-_Percent_Torque"),
    Signal("h72", "pi2", "Aftertreatment_1_Diesel_Exhaust_Fluid_Tank_Temperature"),
    Signal("h72", "pi3", "Cruise_Control_Set_Speed"),
    Signal("h72", "pi4", "Drivers_Demand_Engine_Percent_Torque", "Driver's_Demand_Engine_-_Percent_Torque"),
    Signal("h72", "pi5", "Engine_Coolant_Temperature"),
    Signal("h72", "pi6", "Engine_Intake_Manifold_1_Pressure", "Engine_Intake_Manifold_#1_Pressure"),
    Signal("h72", "pi7", "Engine_Intake_Manifold_1_Temperature"),
    Signal("h72", "pi8", "Engine_Oil_Pressure"),
    Signal("h72", "pi9", "Engine_Percent_Load_At_Current_Speed"),
    Signal("h72", "pi10", "Engine_Reference_Torque"),
    Signal("h72", "pi11", "Nominal_Friction_Percent_Torque", "Nominal_Friction_-_Percent_Torque"),
    Signal("h72", "pi12", "Time_Since_Engine_Start"),
    Signal("h72", "pi13", "Engine_Demand_Percent_Torque", "Engine_Demand_-_Percent_Torque"),
    Signal("h72", "pi14", "Engine_Total_Revolutions"),
    Signal("h72", "pi15", "High_Resolution_Total_Vehicle_Distance"),
    Signal("h72", "pi16", "Gross_Combination_Weight"),
    Signal("h72", "pi17", "Unfiltered_Raw_Vehicle_Weight"),
    Signal("h72", "pi18", "Diesel_Particulate_Filter_1_Time_Since_Last_Active_Regeneration"),
    Signal("h72", "pi19", "Diesel_Exhaust_Fluid_Quality_Malfunction_Time"),
    Signal("h72", "pi20", "Diesel_Exhaust_Fluid_Tank_1_Empty_Time"),
    Signal("h72", "pi21", "Engine_Exhaust_Pressure_1"),
    Signal("h72", "pi22", "SCR_Operator_Inducement_Total_Time"),
    Signal("h72", "pi23", "Aftertreatment_1_Total_Regeneration_Time"),
    Signal("h72", "pi24", "Aftertreatment_1_Total_Disabled_Time"),
    Signal("h72", "pi25", "Aftertreatment_1_Total_Number_of_Active_Regenerations"),
    Signal("h72", "pi26", "Aftertreatment_1_Diesel_Particulate_Filter_Total_Number_of_Active_Regeneration_Inhibit_Requests"),
    Signal("h72", "pi27", "Aftertreatment_1_Diesel_Particulate_Filter_Total_Number_of_Active_Regeneration_Manual_Requests"),
    Signal("h72", "pi28", "Aftertreatment_1_Average_Time_Between_Active_Regenerations"),
    Signal("h72", "pi29", "Aftertreatment_1_Diesel_Exhaust_Fluid_Doser_Absolute_Pressure"),
    Signal("h73", None, "Displacement"),
    Signal("h74", None, "Engine_Model"),
    Signal("h75", None, "Gradient"),
    Signal("h76", None, "Accel_Rate"),
    Signal("h77", None, "Fuel_TANK_Level"),
    Signal("h78", None, "Rear_Axle_Ratio"),
    Signal("h79", None, "Transmission_Model"),
    Signal("h80", None, "Tire_Model"),
    Signal("h71", "pn45", "Estimated_Engine_Parasitic_Losses_Percent_Torque"),
    Signal("h71", "pn46", "Aftertreatment_1_Total_Diesel_Exhaust_Fluid_Used"),
    Signal("h71", "pn47", "Auxiliary_Temperature_1"),
    Signal("h71", "pn48", "Auxiliary_Temperature_2"),
    Signal("h71", "pn49", "Engine_alternate_droop_accelerator_1_select"),
    Signal("h71", "pn50", "Engine_Exhaust_Gas_Recirculation_1_Differential_Pressure"),
    Signal("h71", "pn51", "Engine_Exhaust_Gas_Recirculation_1_Temperature"),
    Signal("h71", "pn52", "Engine_Oil_Level"),
    Signal("h71", "pn53", "Remote_Accelerator_pedal_position"),
    Signal("h72", "pi30", "Engine_alternate_rating_select"),
    Signal("h72", "pi31", "Engine_Starter_Mode"),
    Signal("h72", "pi32", "Emission_Control_System_Operator_Inducement_Severity"),
    Signal("h151", None, "Active_Faults"),
)

# The legacy layout decodes the first 128 signals only (everything before ``pn45``).
LEGACY_SIGNAL_COUNT = 128

SIGNAL_GROUPS: tuple[str, ...] = ("h70", "h71", "h72")
NUMERIC_GROUPS: tuple[str, ...] = ("h71", "h72")


def declared_keys(group: str, signals: Sequence[Signal] = SIGNALS) -> list[str]:
    """Declared map keys of one signal group, in numeric key order."""
    keys = [s.key for s in signals if s.field == group and s.key is not None]
    return sorted(keys, key=lambda k: int(k.lstrip("abcdefghijklmnopqrstuvwxyz")))


def signal_column(signal: Signal) -> Column:
    if signal.key is None:
        return F.col(signal.field)
    return F.try_element_at(F.col(signal.field), F.lit(signal.key))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def signal_expression(signal: Signal, name: str) -> str:
    """SQL text of one decoded column (a missing map key gives NULL)."""
    if signal.key is None:
        return f"{_quoted(signal.field)} AS {_quoted(name)}"
    return f"try_element_at({_quoted(signal.field)}, '{signal.key}') AS {_quoted(name)}"


def decode_signals(raw: DataFrame, signals: Sequence[Signal] = SIGNALS, legacy: bool = False,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Project raw heartbeats onto decoded signal columns (plus any ``keep`` columns).

    The projection is passed as one list of SQL expressions, so building it costs a single
    call into the JVM however many signals the dictionary holds."""
    exprs = [_quoted(c) for c in keep]
    exprs += [signal_expression(s, (s.legacy or s.name) if legacy else s.name) for s in signals]
    return raw.selectExpr(*exprs)


def legacy_signals() -> tuple[Signal, ...]:
    return SIGNALS[:LEGACY_SIGNAL_COUNT]
